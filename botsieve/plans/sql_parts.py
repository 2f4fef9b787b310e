"""Common table expressions shared by the DuckDB statements that stand beside the queries.

Each statement says in the most direct way what its query returns, with no regard for scale. The
tests run it on the same tables and compare.
"""

EVENTS_CTE = """
usable AS (
    SELECT *, event_type = 'click' AS is_click,
           unix_time - (unix_time % 10 + 10) % 10 AS window_start,
           unix_time - (unix_time % 3600 + 3600) % 3600 AS hour_start,
           floor(epoch(arrived_at))::BIGINT AS arrival,
           arrival - (arrival % 10 + 10) % 10 AS arrival_window
    FROM ad_events
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL
      AND ip IS NOT NULL AND event_type IS NOT NULL
)"""

COUNT_EXPRS = """count(*) AS event_count, count(*) FILTER (is_click) AS click_count,
           count(*) FILTER (NOT is_click) AS view_count,
           count(DISTINCT category_id) AS category_count"""

IS_BOT_EXPR = (
    "(event_count > 10 OR category_count > 10 OR click_count >= 4 * view_count)"
)

SUMMARY_EXPR = """printf('ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d',
                    ip, event_count, click_count, view_count, category_count)"""

SUMMARY_PATTERN = (
    "(?s)^ip: (.*), event rate: ([0-9]{1,18}), clickRate: ([0-9]{1,18}), "
    "viewRate: ([0-9]{1,18}), categories: ([0-9]{1,18})$"
)


def build_floor_expr(seconds: str, step: int | str) -> str:
    return f"({seconds} - ({seconds} % {step} + {step}) % {step})"


def verdicts(
    events: str = "usable", window: str = "window_start", name: str = "verdicts"
) -> str:
    """Counts, categories and ``is_bot`` per address and window."""
    return f"""
{name} AS (
    SELECT ip, {window} AS window_start, {COUNT_EXPRS},
           list_sort(list(DISTINCT category_id)) AS categories, {IS_BOT_EXPR} AS is_bot
    FROM {events} GROUP BY 1, 2
)"""


VERDICTS_CTE = f"{EVENTS_CTE}, {verdicts()}"

CLASSIFIED_EVENTS_CTE = f"""{VERDICTS_CTE},
judged AS (SELECT usable.*, is_bot FROM usable JOIN verdicts USING (ip, window_start))"""


def build_json_field_expr(document: str, name: str, kind: str) -> str:
    """A top-level field if it has exactly the type ``BIGINT`` or ``VARCHAR``, else null."""
    return f"""CASE WHEN json_type({document}, '$.{name}') IN ('{kind}', 'U{kind}')
                THEN try_cast({document} ->> '$.{name}' AS {kind}) END"""


def _build_messages_cte(table: str, text: str) -> str:
    return f"""
texts AS (SELECT *, {text} AS text FROM {table}),
objects AS (
    SELECT *, CASE WHEN NOT json_valid(text) THEN NULL
                   WHEN json_type(text) = 'OBJECT' THEN text::JSON END AS document
    FROM texts
),
parsed AS (
    SELECT *, {build_json_field_expr("document", "unix_time", "BIGINT")} AS unix_time,
           {build_json_field_expr("document", "category_id", "BIGINT")} AS category_id,
           {build_json_field_expr("document", "ip", "VARCHAR")} AS ip,
           {build_json_field_expr("document", "type", "VARCHAR")} AS event_type,
           unix_time IS NOT NULL AND category_id IS NOT NULL
               AND ip IS NOT NULL AND event_type IS NOT NULL AS is_valid
    FROM objects
),
usable AS (
    SELECT *, event_type = 'click' AS is_click, {build_floor_expr("unix_time", 10)} AS window_start
    FROM parsed WHERE is_valid
)"""


UNFRAMED_LINE_EXPR = (
    r"regexp_replace(regexp_replace(line_text, '^\[', ''), '[,\]]$', '')"
)
TOPIC_MESSAGES_CTE = _build_messages_cte("topic_records", "try(decode(msg_value))")
LOG_MESSAGES_CTE = _build_messages_cte("log_lines", UNFRAMED_LINE_EXPR)

ARRIVAL_WINDOW_EXPR = "floor(epoch(arrived_at) / 10)::BIGINT * 10"

CLOSED_WINDOWS_CTE = f"""{verdicts()},
closed AS (SELECT * FROM verdicts WHERE window_start <= (SELECT max(unix_time) - 20 FROM usable))"""


def build_accepted_writes_cte(writes: str = "key_writes") -> str:
    """First write wins: walk each key's writes, carrying the accepted one. Needs RECURSIVE."""
    return f"""
numbered AS MATERIALIZED (
    SELECT *, written_at + ttl_seconds AS expires_at,
           row_number() OVER (PARTITION BY reg_key ORDER BY written_at, write_id) AS place
    FROM {writes} WHERE ttl_seconds > 0
),
walk AS (
    SELECT reg_key, place, expires_at FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.reg_key, min(later.place), arg_min(later.expires_at, later.place)
    FROM walk JOIN numbered AS later
      ON later.reg_key = walk.reg_key AND later.written_at >= walk.expires_at
    GROUP BY later.reg_key
),
accepted AS (SELECT * FROM numbered SEMI JOIN walk USING (reg_key, place))"""


def build_watermarks_cte(period_seconds: int) -> str:
    """The events in one batch per period of arrival, with the watermark before and after it."""
    batch = f"floor(epoch(arrived_at) / {period_seconds})::BIGINT"
    return f"""
marks AS (
    SELECT {batch} AS batch,
           max(max(unix_time)) OVER (
               ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 10 AS mark_before,
           max(max(unix_time)) OVER (ORDER BY batch) - 10 AS mark_after
    FROM usable GROUP BY batch
),
batched AS (
    SELECT *, coalesce(window_start + 10 <= mark_before, false) AS is_late
    FROM usable JOIN marks ON batch = {batch}
)"""
