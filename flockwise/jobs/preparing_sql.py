"""What the jobs of :mod:`flockwise.jobs.preparing` return, stated in DuckDB SQL."""

from flockwise.jobs.inputs_sql import POINTS

_NUMBER_PATTERN = r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

SHEET_IMPORT = f"""
WITH cut AS (
    SELECT file_name, line_no, regexp_extract(raw_line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['i', 'x', 'y']) AS raw,
        [trim(regexp_replace(cell, '^"(.*)"$', '\\1'), ' ') FOR cell IN [raw['i'], raw['x'], raw['y']]] AS cells
    FROM sheet_lines WHERE line_no != 1
), typed AS (
    SELECT file_name, line_no, try_cast(cells[1] AS BIGINT) AS id,
        try_cast(cells[2] AS DOUBLE) AS x_val, try_cast(cells[3] AS DOUBLE) AS y_val,
        coalesce(
            regexp_full_match(cells[1], '[0-9]{{1,18}}')
            AND regexp_full_match(cells[2], '{_NUMBER_PATTERN}') AND (cells[2] = '' OR isfinite(x_val))
            AND regexp_full_match(cells[3], '{_NUMBER_PATTERN}') AND (cells[3] = '' OR isfinite(y_val)),
            false
        ) AS is_good
    FROM cut
)
SELECT file_name, line_no,
    if(row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1, 'loaded', 'replaced') AS status,
    id, x_val, y_val
FROM typed WHERE is_good
UNION ALL
SELECT file_name, line_no, 'rejected', NULL, NULL, NULL FROM typed WHERE NOT is_good
"""

PREPARE_POINTS = """
SELECT person_id AS pk_col, age::DOUBLE AS x_val, weight_kg / pow(height_cm::DOUBLE / 100, 2) AS y_val
FROM people WHERE isfinite(x_val) AND isfinite(y_val)
"""

KEY_VIOLATIONS = """
SELECT min(person_id) AS first_person_id, badge_code, if(badge_code IS NULL, 'missing', 'repeated') AS problem,
    count(*) AS n_rows,
    count(DISTINCT (age, height_cm)) FILTER (age IS NOT NULL AND height_cm IS NOT NULL) AS n_points
FROM people GROUP BY badge_code HAVING badge_code IS NULL OR count(*) > 1
"""

SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS n_null, count(v) - count(u) AS n_not_finite,
        count(u) AS n_usable, min(u) AS min_val, max(u) AS max_val, avg(u) AS mean_val, stddev_pop(u) AS std_val
    FROM (SELECT {name}::DOUBLE AS v, if(isfinite(v), v, NULL) AS u FROM people)
    """ for name in ("age", "height_cm", "weight_kg", "daily_steps"))

NEIGHBOR_DISTANCES = f"""
WITH usable AS ({POINTS}),
reaches AS (
    SELECT p.pk_col, sqrt(list_max(min(pow(p.x_val - q.x_val, 2) + pow(p.y_val - q.y_val, 2), 5))) AS reach
    FROM usable p JOIN usable q ON p.pk_col != q.pk_col GROUP BY p.pk_col
)
SELECT * FROM usable LEFT JOIN reaches USING (pk_col)
"""
