"""Reference SQL (DuckDB dialect) for runs, sinks and watcher-driven runs.

Defaults match the jobs' replay defaults: run time 2026-04-01 00:00:00 and the default input
folder /landing/orders/web/*.csv for select_inputs.
"""

from __future__ import annotations

from orderwash.contract import CANONICAL_COLUMNS, TYPED_TYPES
from orderwash.operators.typed_sql import STAGES_CTES
from orderwash.plans.watcher_sql import PLAN_CTES

_ROW = ["file_id", "line_no", "source_file", *CANONICAL_COLUMNS]
_ROWS = ", ".join(_ROW)
RUN_TS = "TIMESTAMP '2026-04-01 00:00:00'"

CLEAN_ORDERS_SQL = f"WITH {STAGES_CTES} SELECT {_ROWS}, {RUN_TS} AS processing_timestamp FROM clean"
STAMP_PROCESSING_TIME_SQL = CLEAN_ORDERS_SQL

RUN_OUTPUTS_SINK_SQL = f"""WITH {STAGES_CTES}
SELECT 'processed' AS dataset, {_ROWS}, {RUN_TS} AS processing_timestamp FROM clean
UNION ALL SELECT 'clean', {_ROWS}, {RUN_TS} FROM clean
UNION ALL SELECT 'duplicates', {_ROWS}, NULL::TIMESTAMP FROM duplicates
UNION ALL SELECT 'invalid', {_ROWS}, NULL::TIMESTAMP FROM invalid"""

# CSV keeps no difference between empty text and NULL, so text reads back as NULL when empty.
_CSV_ROW = ", ".join(
    f"nullif({c}, '') AS {c}" if c == "source_file" or (c in TYPED_TYPES and TYPED_TYPES[c].simpleString() == "string") else c
    for c in _ROW
)
CSV_SINK_SQL = f"WITH {STAGES_CTES} SELECT {_CSV_ROW}, {RUN_TS} AS processing_timestamp FROM clean"

_SLUG = "regexp_replace(regexp_replace(source_file, '\\.[^.]*$', ''), '[^a-zA-Z0-9_\\-]', '_', 'g')"
DUPLICATES_BY_SOURCE_SINK_SQL = f"WITH {STAGES_CTES} SELECT {_SLUG} AS source_slug, {_ROWS} FROM duplicates"

SELECT_INPUTS_SQL = """
SELECT (row_number() OVER (ORDER BY path))::INTEGER AS position, path
FROM (SELECT DISTINCT path FROM landing_files WHERE regexp_full_match(path, '/landing/orders/web/[^/]*\\.csv'))"""

POLL_TIMES = "poll_times AS (SELECT poll_id, max(polled_at) AS polled_at FROM file_snapshots GROUP BY poll_id)"
AS_OF = """
    SELECT c.poll_id, c.polled_at, c.path, arg_max(v.file_id, (v.arrived_at, v.file_id)) AS file_id
    FROM {chosen} c JOIN landing_files v ON v.path = c.path AND v.arrived_at <= c.polled_at
    GROUP BY c.poll_id, c.polled_at, c.path"""

# The file version behind each path of the latest listing.
LATEST_FILES_CTES = f"""{POLL_TIMES},
last_listing AS (
    SELECT DISTINCT s.poll_id, t.polled_at, s.path FROM file_snapshots s JOIN poll_times t USING (poll_id)
    WHERE s.poll_id = (SELECT max(poll_id) FROM file_snapshots)
      AND regexp_extract(s.path, '([^/]*)$', 1) LIKE '%.csv'
),
chosen AS ({AS_OF.format(chosen="last_listing")})"""

DAILY_FULL_CLEAN_SQL = f"""WITH {STAGES_CTES}, {LATEST_FILES_CTES}
SELECT {", ".join(f"c.{x}" for x in _ROW)}, {RUN_TS} AS processing_timestamp
FROM chosen f JOIN clean c USING (file_id)"""

_RUN_FILES = f"""{POLL_TIMES},
run_polls AS (
    SELECT w.poll_id, t.polled_at, w.files FROM walk w JOIN poll_times t USING (poll_id)
    WHERE w.decision IN ('process', 'process_all')
),
chosen_paths AS (SELECT poll_id, polled_at, unnest(files) AS path FROM run_polls),
run_files AS ({AS_OF.format(chosen="chosen_paths")})"""

CLEAN_ORDERS_INCREMENTAL_SQL = f"""WITH RECURSIVE {PLAN_CTES}, {STAGES_CTES}, {_RUN_FILES}
SELECT r.poll_id, {", ".join(f"c.{x}" for x in _ROW)}, r.polled_at AS processing_timestamp
FROM run_files r JOIN clean c USING (file_id)"""

# A path keeps the rows of the last run that cleaned it, unless a later run's listing lacks it.
CURRENT_CLEAN_ORDERS_SQL = f"""WITH RECURSIVE {PLAN_CTES}, {STAGES_CTES}, {_RUN_FILES},
last_run AS (
    SELECT path, arg_max(poll_id, poll_id) AS poll_id, arg_max(file_id, poll_id) AS file_id,
        arg_max(polled_at, poll_id) AS polled_at
    FROM run_files GROUP BY path
),
kept AS (
    SELECT * FROM last_run r WHERE NOT EXISTS (
        SELECT 1 FROM run_polls q WHERE q.poll_id > r.poll_id
          AND NOT EXISTS (SELECT 1 FROM listing l WHERE l.poll_id = q.poll_id AND l.path = r.path))
)
SELECT k.path, k.poll_id, {", ".join(f"c.{x}" for x in _ROW)}, k.polled_at AS processing_timestamp
FROM kept k JOIN clean c USING (file_id)"""
