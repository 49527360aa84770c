"""DataFrame -> DataFrame building blocks: row changes, versioned snapshots, joins and profiling."""
