"""lakeshift: batch ETL and analytics jobs expressed as Spark DataFrame plans.

The package rebuilds four families of data work on Spark:

* racing feeds: dated drops ingested into a processed layer, denormalised and
  ranked into season standings and dominance reports;
* taxi trips: raw monthly folders promoted to silver and gold partitions, plus
  profiling and discovery reports;
* shopper profiles: nested purchase and preference documents flattened, merged
  and mined for top products;
* warehouse shipments: shift-based despatch views, load-unit classes and
  fractional unit allocation.

Modules:

``session``     session construction and the shared scratch folder
``storage``     path-based tables: existence checks, run folders, staging
``sources``     file readers (CSV variants, JSON, Parquet, partitions, rejects)
``sinks``       writers (Parquet, CSV, partitioned, JDBC in batches, mapped copy)
``functions``   Column -> Column helpers (classification, parsing, dates)
``operators``   DataFrame -> DataFrame building blocks (merges, versions, joins)
``plans``       the end-to-end jobs, one module per workload
``streaming``   Structured Streaming variants of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
