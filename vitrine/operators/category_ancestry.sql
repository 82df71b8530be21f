-- Root, depth and slug path of every category, walking parent pointers.
WITH RECURSIVE walk(category_id, root_category_id, depth, path) AS (
  SELECT category_id, category_id, 0, slug FROM categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, w.root_category_id, w.depth + 1, w.path || '/' || c.slug
  FROM categories c JOIN walk w ON c.parent_category_id = w.category_id
  WHERE w.depth < 10000
), orphan(category_id) AS (
  SELECT c.category_id FROM categories c
  WHERE c.parent_category_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.parent_category_id)
  UNION
  SELECT c.category_id FROM categories c JOIN orphan o ON c.parent_category_id = o.category_id
)
SELECT c.category_id,
       w.root_category_id,
       CAST(w.depth AS INTEGER) AS depth,
       w.path,
       CASE WHEN w.category_id IS NOT NULL THEN 'ok'
            WHEN c.category_id IN (SELECT category_id FROM orphan) THEN 'orphan'
            ELSE 'cycle' END AS status
FROM categories c LEFT JOIN walk w ON c.category_id = w.category_id
