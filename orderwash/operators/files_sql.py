"""Reference SQL (DuckDB dialect) for the file-level queries, used to test the Spark jobs."""

from __future__ import annotations

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS
from orderwash.operators.typed_sql import STAGES_CTE

_SLUG = "regexp_replace(regexp_replace(name, '\\.[^.]*$', ''), '[^a-zA-Z0-9_\\-]', '_', 'g')"

SOURCE_SLUG_SQL = f"SELECT file_id, name AS source_file, {_SLUG} AS source_slug FROM landing_files"

FILE_SLUG_COLLISIONS_SQL = f"""
SELECT {_SLUG} AS source_slug, list_sort(list(DISTINCT name)) AS names, count(*) AS files
FROM landing_files GROUP BY 1 HAVING count(DISTINCT name) >= 2"""

BASENAME_COLLISIONS_SQL = """
SELECT name, list_sort(list(DISTINCT folder)) AS folders, count(*) AS files
FROM landing_files GROUP BY name HAVING count(DISTINCT folder) >= 2"""

LATE_ARRIVING_FILES_SQL = """
SELECT file_id, path, modified_at, arrived_at,
    (epoch_us(arrived_at) - epoch_us(modified_at)) / 1e6 AS lag_seconds
FROM landing_files WHERE (epoch_us(arrived_at) - epoch_us(modified_at)) / 1e6 > 86400"""

# Common folder prefix by brute force: the longest run of leading segments shared by all
# folders of a name.
SOURCE_FILE_NAMES_SQL = """
WITH per_name AS (
    SELECT name, list(DISTINCT string_split(folder, '/')) AS segs FROM landing_files GROUP BY name
),
prefix AS (
    SELECT name, len(segs) AS n_folders,
        (SELECT max(k) FROM range(0, 1 + list_min(list_transform(segs, lambda s: len(s)))) t(k)
         WHERE len(list_distinct(list_transform(segs, lambda s: array_to_string(s[1:k], '/')))) = 1) AS k,
        segs[1] AS first
    FROM per_name
)
SELECT f.file_id, f.name AS source_file,
    CASE WHEN p.n_folders <= 1 THEN f.name
         WHEN p.k = 0 THEN f.path
         ELSE substr(f.path, length(array_to_string(p.first[1:p.k], '/')) + 2) END AS label
FROM landing_files f JOIN prefix p USING (name)"""

_LINE = ", ".join(f"{c}" for c in CANONICAL_COLUMNS)
FILE_COPIES_SQL = f"""
WITH lines AS (
    SELECT file_id, ({_LINE}) AS line, count(*) AS n FROM order_rows GROUP BY ALL
),
prints AS (
    SELECT file_id, list_sort(list((line::VARCHAR, n))) AS fingerprint, sum(n) AS lines
    FROM lines GROUP BY file_id
)
SELECT min(file_id) AS first_file_id, list_sort(list(file_id)) AS file_ids, any_value(lines) AS lines
FROM prints GROUP BY fingerprint HAVING count(*) >= 2"""

_NK = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in NON_KEY_COLUMNS)
_KEYJ = " AND ".join(f"n.{c} = o.{c}" for c in KEY_COLUMNS)
REWRITE_CHANGES_SQL = f"""{STAGES_CTE},
pairs AS (
    SELECT path, lag(file_id) OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS old_file_id,
        file_id AS new_file_id
    FROM landing_files QUALIFY old_file_id IS NOT NULL
)
SELECT p.path, p.old_file_id, p.new_file_id,
    (SELECT count(*) FROM clean n WHERE n.file_id = p.new_file_id AND NOT EXISTS
        (SELECT 1 FROM clean o WHERE o.file_id = p.old_file_id AND {_KEYJ})) AS keys_added,
    (SELECT count(*) FROM clean o WHERE o.file_id = p.old_file_id AND NOT EXISTS
        (SELECT 1 FROM clean n WHERE n.file_id = p.new_file_id AND {_KEYJ})) AS keys_removed,
    (SELECT count(*) FROM clean n JOIN clean o ON {_KEYJ}
        WHERE n.file_id = p.new_file_id AND o.file_id = p.old_file_id AND NOT ({_NK})) AS keys_changed,
    (SELECT count(*) FROM clean n JOIN clean o ON {_KEYJ}
        WHERE n.file_id = p.new_file_id AND o.file_id = p.old_file_id AND ({_NK})) AS keys_same
FROM pairs p"""

PATH_VERSION_HISTORY_SQL = f"""
WITH changes AS ({REWRITE_CHANGES_SQL}),
gaps AS (
    SELECT path, arrived_at,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY path ORDER BY arrived_at, file_id)) AS gap
    FROM landing_files
)
SELECT g.path, count(*) AS versions, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    max(gap) / 1e6 AS max_gap_seconds,
    coalesce((SELECT sum(keys_added) FROM changes c WHERE c.path = g.path), 0)::BIGINT AS keys_added,
    coalesce((SELECT sum(keys_removed) FROM changes c WHERE c.path = g.path), 0)::BIGINT AS keys_removed,
    coalesce((SELECT sum(keys_changed) FROM changes c WHERE c.path = g.path), 0)::BIGINT AS keys_changed
FROM gaps g GROUP BY g.path HAVING count(*) >= 2"""
