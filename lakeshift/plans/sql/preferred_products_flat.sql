-- One row per preferred product of each cart; empty or null arrays keep one null row.
SELECT cartId, userId, unnest(CASE WHEN len(preferredProducts) > 0 THEN preferredProducts ELSE [NULL::INTEGER] END) AS preferred_product
FROM preferences
