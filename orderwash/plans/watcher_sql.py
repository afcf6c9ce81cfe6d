"""Reference SQL (DuckDB dialect) for the watcher queries, used to test the Spark jobs.

The plan is stated here the way the watcher runs: a recursive walk over the polls in order,
carrying the saved manifest, which checks the join-based planner of :mod:`watcher`.
"""

from __future__ import annotations

LISTING_CTE = """
listing AS (
    SELECT DISTINCT poll_id, path, modified_at, created_at, size_bytes FROM file_snapshots
    WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv'
)"""

CHANGED_FILES_SQL = f"""WITH {LISTING_CTE}
SELECT c.poll_id, c.path, CASE WHEN p.path IS NULL THEN 'new' ELSE 'changed' END AS change
FROM listing c LEFT JOIN listing p ON p.poll_id = c.poll_id - 1 AND p.path = c.path
WHERE c.poll_id >= 2 AND (p.path IS NULL OR NOT (
    c.modified_at IS NOT DISTINCT FROM p.modified_at AND c.created_at IS NOT DISTINCT FROM p.created_at
    AND c.size_bytes IS NOT DISTINCT FROM p.size_bytes))"""

REMOVED_FILES_SQL = f"""WITH {LISTING_CTE}
SELECT p.poll_id + 1 AS poll_id, p.path FROM listing p
WHERE p.poll_id + 1 <= (SELECT max(poll_id) FROM file_snapshots)
  AND NOT EXISTS (SELECT 1 FROM listing c WHERE c.poll_id = p.poll_id + 1 AND c.path = p.path)"""

PLAN_CTES = f"""{LISTING_CTE},
polls AS (SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS seq FROM (SELECT DISTINCT poll_id FROM file_snapshots)),
lists AS (
    SELECT p.poll_id, p.seq,
        coalesce((SELECT list(struct_pack(path := l.path, sig := (l.modified_at, l.created_at, l.size_bytes)::VARCHAR) ORDER BY l.path)
                  FROM listing l WHERE l.poll_id = p.poll_id), []) AS items
    FROM polls p
),
walk AS (
    SELECT seq, poll_id, 'baseline' AS decision, []::VARCHAR[] AS files, []::VARCHAR[] AS removed,
        items AS saved
    FROM lists WHERE seq = 1
    UNION ALL
    SELECT seq, poll_id, decision,
        CASE decision WHEN 'process' THEN list_sort(list_transform(changed, lambda i: i.path))
                      WHEN 'process_all' THEN list_sort(list_transform(items, lambda i: i.path))
                      ELSE [] END,
        CASE WHEN decision IN ('process', 'process_all') THEN list_sort(list_transform(gone, lambda m: m.path)) ELSE [] END,
        CASE WHEN decision = 'skip' THEN manifest ELSE items END
    FROM (
        SELECT *,
            CASE WHEN len(manifest) = 0 THEN 'baseline'
                 WHEN len(changed) = 0 AND len(gone) = 0 THEN 'skip'
                 WHEN len(changed) > 0 THEN 'process'
                 ELSE 'process_all' END AS decision
        FROM (
            SELECT l.seq, l.poll_id, l.items, w.saved AS manifest,
                list_filter(l.items, lambda i: NOT list_contains(w.saved, i)) AS changed,
                list_filter(w.saved, lambda m: NOT list_contains(list_transform(l.items, lambda i: i.path), m.path)) AS gone
            FROM walk w JOIN lists l ON l.seq = w.seq + 1
        )
    )
)"""

INCREMENTAL_PLAN_SQL = f"WITH RECURSIVE {PLAN_CTES} SELECT poll_id, decision, files, removed FROM walk"
