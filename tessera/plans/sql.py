"""Reference SQL for the table queries, written for DuckDB over the same tables.

Each constant states, in plain SQL with the tables registered as views
under their names, what one query of :mod:`tessera.plans.tables` returns.
The test suite runs them in DuckDB and compares the results with the Spark
plans, so the Spark implementation and its specification are checked
against an independent engine.  Graph reachability is written as recursive
SQL (transitive closure), independent of the propagation rounds used in
Spark.
"""

# The line rules for landed text as a CTE: cleaned body, trimmed fields, layout and reason.
JUDGED_LINES_CTE = r"""
WITH cleaned AS (
  SELECT line_id, path, line_no,
         regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',+$', '') AS body
  FROM landing_lines),
split AS (
  SELECT line_id, path, line_no,
         CASE WHEN body = '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(body, ','), lambda x: trim(x, ' ')) END AS f,
         CASE WHEN starts_with(path, 'matrix/') THEN 'matrix'
              WHEN starts_with(path, 'graph/') THEN 'graph'
              WHEN starts_with(path, 'emp/') THEN 'emp'
              WHEN starts_with(path, 'dept/') THEN 'dept'
              WHEN starts_with(path, 'meas/') THEN 'meas' END AS layout
  FROM cleaned),
typed AS (
  SELECT *,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+')
                                     THEN TRY_CAST(x AS BIGINT) END) AS ints,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x,
        '[+-]?([0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity)')
        THEN TRY_CAST(regexp_replace(x, '^\+', '') AS DOUBLE) END) AS dbls
  FROM split),
judged AS (
  SELECT line_id, path, line_no, layout, f, ints, dbls,
    CASE
      WHEN len(f) = 0 THEN 'blank'
      WHEN layout = 'matrix' AND len(f) < 3 THEN 'missing_field'
      WHEN layout IN ('emp') AND len(f) < 3 THEN 'missing_field'
      WHEN layout IN ('dept', 'meas') AND len(f) < 2 THEN 'missing_field'
      WHEN layout = 'matrix' AND (ints[1] IS NULL OR ints[2] IS NULL OR dbls[3] IS NULL) THEN 'bad_number'
      WHEN layout = 'graph' AND list_count(ints) < len(f) THEN 'bad_number'
      WHEN layout IN ('emp', 'dept') AND ints[2] IS NULL THEN 'bad_number'
      WHEN layout = 'meas' AND (ints[1] IS NULL OR dbls[2] IS NULL) THEN 'bad_number'
      WHEN layout IS NULL THEN 'unknown_layout'
    END AS reason
  FROM typed)
"""

VALIDATE_LANDING_LINES = JUDGED_LINES_CTE + """
SELECT line_id, path, line_no, reason FROM judged WHERE reason IS NOT NULL
"""

LANDING_FILE_REPORT = JUDGED_LINES_CTE + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'blank') AS blank
FROM judged GROUP BY path
"""

READ_MATRIX_LINES = JUDGED_LINES_CTE + """
SELECT line_id, regexp_extract(path, '^matrix/([^/]+)/', 1) AS matrix,
       ints[1] AS i, ints[2] AS j, dbls[3] AS v
FROM judged WHERE layout = 'matrix' AND reason IS NULL
"""

READ_ADJACENCY_LINES = JUDGED_LINES_CTE + """
SELECT line_id, ints[1] AS vid, ints[2:] AS adj
FROM judged WHERE layout = 'graph' AND reason IS NULL
"""

READ_EMPLOYEE_LINES = JUDGED_LINES_CTE + """
SELECT line_id, f[1] AS name, ints[2] AS dno, f[3] AS address
FROM judged WHERE layout = 'emp' AND reason IS NULL
"""

READ_DEPARTMENT_LINES = JUDGED_LINES_CTE + """
SELECT line_id, f[1] AS name, ints[2] AS dno
FROM judged WHERE layout = 'dept' AND reason IS NULL
"""

READ_MEASUREMENT_LINES = JUDGED_LINES_CTE + """
SELECT line_id, ints[1] AS key, dbls[2] AS value
FROM judged WHERE layout = 'meas' AND reason IS NULL
"""

# -- matrices --------------------------------------------------------------------------

STAGED_ENTRIES = "SELECT i, j, v FROM lhs_entries"

PARTIAL_PRODUCTS = """
SELECT m.i, n.j, m.v * n.v AS v FROM lhs_entries m JOIN rhs_entries n ON m.j = n.i
"""

SUMMED_CELLS = "SELECT i, j, sum(v) AS v FROM lhs_entries GROUP BY i, j"

SORTED_CELLS = """
SELECT i, j, v, row_number() OVER (ORDER BY i, j) AS pos
FROM (SELECT i, j, sum(v) AS v FROM lhs_entries GROUP BY i, j) ORDER BY pos
"""

PRODUCT_CELLS = """
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM lhs_entries m JOIN rhs_entries n ON m.j = n.i GROUP BY m.i, n.j
"""

MATRIX_VECTOR_CELLS = """
SELECT m.i, x.j, sum(m.v * x.v) AS v
FROM lhs_entries m JOIN vector_entries x ON m.j = x.i GROUP BY m.i, x.j
"""

GRAM_CELLS = """
SELECT r.j AS a, s.j AS b, sum(r.v * s.v) AS v
FROM lhs_entries r JOIN lhs_entries s ON r.i = s.i GROUP BY r.j, s.j
"""

ROW_SUMS = "SELECT i, count(*) AS entries, sum(v) AS total FROM lhs_entries GROUP BY i"

COLUMN_SUMS = "SELECT j, count(*) AS entries, sum(v) AS total FROM lhs_entries GROUP BY j"

MATRIX_PROFILE = " UNION ALL ".join(f"""
(SELECT '{t}' AS matrix, count(*) AS entries,
        (SELECT count(*) FROM (SELECT DISTINCT i, j FROM {t})) AS cells,
        count(DISTINCT i) AS row_indices, count(DISTINCT j) AS col_indices,
        (SELECT count(*) FROM (SELECT i, j FROM {t} GROUP BY i, j HAVING count(*) > 1)) AS repeated_cells,
        count(*) FILTER (WHERE v IS NULL) AS null_values,
        count(*) FILTER (WHERE isnan(v) OR isinf(v)) AS nonfinite_values,
        count(*) FILTER (WHERE v = 0) AS zero_values,
        count(*) FILTER (WHERE i < 0 OR j < 0) AS negative_indices
 FROM {t})""" for t in ("lhs_entries", "rhs_entries", "vector_entries"))

FROBENIUS_NORM = """
SELECT sqrt(coalesce(sum(v * v), 0.0)) AS norm
FROM (SELECT i, j, sum(v) AS v FROM lhs_entries GROUP BY i, j)
"""

PRODUCT_ROW_TOP_CELLS = """
SELECT i, place, j, v FROM (
  SELECT i, j, v, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INTEGER) AS place
  FROM (SELECT m.i, n.j, sum(m.v * n.v) AS v
        FROM lhs_entries m JOIN rhs_entries n ON m.j = n.i GROUP BY m.i, n.j)
  WHERE v IS NOT NULL AND NOT isnan(v))
WHERE place <= 3
"""

UPDATED_PRODUCT_CELLS = JUDGED_LINES_CTE + """
, landed AS (
  SELECT path, ints[1] AS i, ints[2] AS j, dbls[3] AS v FROM judged WHERE layout = 'matrix' AND reason IS NULL),
m AS (SELECT i, j, v, false AS added FROM lhs_entries
      UNION ALL SELECT i, j, v, true FROM landed WHERE starts_with(path, 'matrix/m/')),
n AS (SELECT i, j, v, false AS added FROM rhs_entries
      UNION ALL SELECT i, j, v, true FROM landed WHERE starts_with(path, 'matrix/n/'))
SELECT m.i, n.j, sum(m.v * n.v) FILTER (NOT m.added AND NOT n.added) AS old_v, sum(m.v * n.v) AS new_v
FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j HAVING bool_or(m.added OR n.added)
"""

RECOMMENDED_COLUMNS = """
WITH c AS (
  SELECT i, j, sum(v) AS v FROM lhs_entries GROUP BY i, j HAVING isfinite(sum(v)) AND abs(sum(v)) >= 1e-9),
lengths AS (SELECT j, sqrt(sum(v * v)) AS size FROM c GROUP BY j),
dots AS (SELECT x.j AS a, y.j AS b, sum(x.v * y.v) AS dot FROM c x JOIN c y ON x.i = y.i AND x.j <> y.j GROUP BY ALL),
cosines AS (
  SELECT a, b, round(dot / (p.size * q.size), 6) AS similarity
  FROM dots JOIN lengths p ON p.j = a JOIN lengths q ON q.j = b),
related AS (
  SELECT * FROM cosines WHERE similarity > 0
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) <= 10),
scores AS (
  SELECT i, b, round(sum(v * similarity), 8) AS score FROM c JOIN related ON j = a
  WHERE NOT EXISTS (SELECT 1 FROM c own WHERE own.i = c.i AND own.j = b) GROUP BY i, b)
SELECT i, CAST(row_number() OVER w AS INTEGER) AS place, b, score FROM scores WHERE score > 0
WINDOW w AS (PARTITION BY i ORDER BY score DESC, b) QUALIFY place <= 10
"""

INVALID_MATRIX_ENTRIES = """
SELECT i, j, v, CASE
    WHEN v IS NULL THEN 'null_value'
    WHEN isnan(v) OR isinf(v) THEN 'not_finite'
    WHEN i < 0 OR j < 0 THEN 'negative_index'
    WHEN j NOT IN (SELECT i FROM rhs_entries) THEN 'no_partner' END AS reason
FROM lhs_entries
WHERE v IS NULL OR isnan(v) OR isinf(v) OR i < 0 OR j < 0 OR j NOT IN (SELECT i FROM rhs_entries)
"""

TUPLE_LINES_OF_N = """
SELECT '((' || i || ',' || j || '),' || CAST(v AS VARCHAR) || ')' AS line FROM rhs_entries
"""

# -- graph -------------------------------------------------------------------------------

_EDGES = "SELECT vid AS src, unnest(adj) AS dst FROM adjacency"

INITIAL_LABELS = "SELECT DISTINCT vid, vid AS label FROM adjacency"

NEIGHBOR_EDGES = _EDGES

LABEL_CANDIDATES = f"""
SELECT DISTINCT vid, vid AS label FROM adjacency
UNION ALL SELECT dst AS vid, src AS label FROM ({_EDGES})
"""

_ONE_ROUND = f"""
SELECT vid, min(label) AS label FROM (
  SELECT vid, vid AS label FROM adjacency
  UNION ALL SELECT dst, src FROM ({_EDGES})) GROUP BY vid
"""

ONE_ROUND_LABELS = _ONE_ROUND

ONE_ROUND_LABEL_SIZES = f"SELECT label, count(*) AS size FROM ({_ONE_ROUND}) GROUP BY label"


def _reach(max_hops: int | None) -> str:
    """Pairs (u, v): u has a line and reaches v in at most ``max_hops`` listed edges."""
    depth = "" if max_hops is None else f" AND r.d < {max_hops}"
    hop = "r.d + 1" if max_hops is not None else "0"
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT vid AS src, unnest(adj) AS dst FROM adjacency),
reach(u, v, d) AS (
  SELECT DISTINCT vid, vid, 0 FROM adjacency
  UNION
  SELECT r.u, e.dst, {hop} FROM reach r JOIN e ON e.src = r.v WHERE true{depth}),
labels AS (SELECT v AS vid, min(u) AS label FROM reach GROUP BY v)
"""


FIVE_ROUND_LABELS = _reach(5) + "SELECT vid, label FROM labels"

FIVE_ROUND_SIZES = _reach(5) + "SELECT label, count(*) AS size FROM labels GROUP BY label"

CONVERGED_LABELS = _reach(None) + "SELECT vid, label FROM labels"

CONVERGED_SIZES = _reach(None) + "SELECT label, count(*) AS size FROM labels GROUP BY label"

CONVERGED_SIZE_HISTOGRAM = _reach(None) + """
SELECT size, count(*) AS groups FROM (SELECT label, count(*) AS size FROM labels GROUP BY label)
GROUP BY size
"""

CONVERGED_EDGE_COUNTS = _reach(None) + """
, pairs AS (SELECT DISTINCT src, dst FROM e)
SELECT l.label, count(*) AS vertices,
       coalesce(max(x.edges), 0) AS edges
FROM labels l LEFT JOIN (
  SELECT lb.label, count(*) AS edges FROM pairs p JOIN labels lb ON lb.vid = p.src GROUP BY lb.label
) x ON x.label = l.label
GROUP BY l.label
"""

MERGED_ADJACENCY = f"""
SELECT a.vid, coalesce(list_sort(list(DISTINCT e.dst) FILTER (WHERE e.dst IS NOT NULL)), []::BIGINT[]) AS adj
FROM (SELECT DISTINCT vid FROM adjacency) a LEFT JOIN ({_EDGES}) e ON e.src = a.vid
GROUP BY a.vid
"""

OUT_DEGREES = f"""
SELECT a.vid, a.listed, coalesce(o.out_degree, 0) AS out_degree
FROM (SELECT vid, sum(len(adj)) AS listed FROM adjacency GROUP BY vid) a
LEFT JOIN (SELECT src AS vid, count(DISTINCT dst) AS out_degree FROM ({_EDGES}) WHERE src <> dst GROUP BY src) o
USING (vid)
"""

IN_DEGREES = f"""
SELECT dst AS vid, count(DISTINCT src) AS in_degree FROM ({_EDGES}) WHERE src <> dst GROUP BY dst
"""

DEGREE_HISTOGRAM = f"SELECT out_degree, count(*) AS vertices FROM ({OUT_DEGREES}) GROUP BY out_degree"

DANGLING_VERTICES = f"""
SELECT dst AS vid, count(DISTINCT src) AS listed_by FROM ({_EDGES})
WHERE dst NOT IN (SELECT vid FROM adjacency) GROUP BY dst
"""

DUPLICATE_VERTEX_LINES = f"""
SELECT l.vid, l.lines, coalesce(n.neighbors, 0) AS neighbors
FROM (SELECT vid, count(*) AS lines FROM adjacency GROUP BY vid HAVING count(*) > 1) l
LEFT JOIN (SELECT src AS vid, count(DISTINCT dst) AS neighbors FROM ({_EDGES}) GROUP BY src) n USING (vid)
"""

SYMMETRIZED_EDGES = f"""
SELECT DISTINCT src, dst FROM (
  SELECT src, dst FROM ({_EDGES}) UNION ALL SELECT dst, src FROM ({_EDGES}))
WHERE src <> dst
"""

UNDIRECTED_COMPONENTS = f"""
WITH RECURSIVE s AS ({SYMMETRIZED_EDGES}),
verts AS (SELECT vid FROM adjacency UNION SELECT dst FROM ({_EDGES})),
reach(u, v) AS (SELECT vid, vid FROM verts UNION SELECT r.u, s.dst FROM reach r JOIN s ON s.src = r.v)
SELECT v AS vid, min(u) AS label FROM reach GROUP BY v
"""

TWO_HOP_PATH_COUNTS = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES}))
SELECT a.src, b.dst, count(*) AS paths FROM e a JOIN e b ON a.dst = b.src GROUP BY a.src, b.dst
"""

THREE_HOP_PATH_COUNTS = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES}))
SELECT a.src, c.dst, count(*) AS walks
FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src GROUP BY a.src, c.dst
"""

TRIANGLE_COUNTS = f"""
WITH s AS ({SYMMETRIZED_EDGES}),
t AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM s a JOIN s b ON a.dst = b.src
      JOIN s c ON c.src = b.dst AND c.dst = a.src
      WHERE a.src < a.dst AND a.dst < b.dst)
SELECT vid, count(*) AS triangles FROM (
  SELECT x AS vid FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY vid
"""

GRAPH_PROFILE = f"""
WITH e AS ({_EDGES}), p AS (SELECT DISTINCT src, dst FROM e),
lined AS (SELECT DISTINCT vid FROM adjacency)
SELECT
  (SELECT count(*) FROM adjacency) AS lines,
  (SELECT count(*) FROM (SELECT vid FROM adjacency UNION SELECT dst FROM e)) AS vertices,
  (SELECT coalesce(sum(len(adj)), 0) FROM adjacency) AS edge_entries,
  (SELECT count(*) FROM p) AS edges,
  (SELECT count(DISTINCT dst) FROM p WHERE dst NOT IN (SELECT vid FROM lined)) AS dangling,
  (SELECT count(*) FROM (SELECT vid FROM adjacency GROUP BY vid HAVING sum(len(adj)) = 0)
     WHERE vid NOT IN (SELECT dst FROM p WHERE src <> dst)) AS isolated,
  (SELECT count(*) FROM (SELECT vid FROM adjacency GROUP BY vid HAVING count(*) > 1)) AS split_vertices,
  (SELECT count(*) FROM p WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM p a WHERE a.src <> a.dst
     AND NOT EXISTS (SELECT 1 FROM p b WHERE b.src = a.dst AND b.dst = a.src)) AS one_way
"""

# -- employees and departments ------------------------------------------------------------------

EMPLOYEE_DEPARTMENT_PAIRS = """
SELECT e.dno, e.name AS ename, d.name AS dname FROM employees e JOIN departments d ON e.dno = d.dno
"""

DOUBLE_SPACE_JOIN_LINES = """
SELECT e.name || '  ' || d.name AS line FROM employees e JOIN departments d ON e.dno = d.dno
"""

DEPARTMENT_HEADCOUNT = """
SELECT d.dno, count(DISTINCT e.emp_id) AS headcount
FROM (SELECT DISTINCT dno FROM departments) d LEFT JOIN employees e ON e.dno = d.dno GROUP BY d.dno
"""

EMPLOYEES_WITHOUT_DEPARTMENT = """
SELECT DISTINCT emp_id, dno FROM employees
WHERE dno IS NULL OR dno NOT IN (SELECT dno FROM departments)
"""

DUPLICATE_DEPARTMENT_NUMBERS = """
SELECT dno, count(*) AS row_count, count(DISTINCT name) AS names
FROM departments GROUP BY dno HAVING count(*) > 1
"""

# -- measurements -------------------------------------------------------------------------------

MEAN_PER_KEY = "SELECT key, avg(value) AS mean FROM measurements GROUP BY key"

_DISTINCT_READINGS = "(SELECT DISTINCT reading_id, key, value, recorded_at, ingested_at FROM measurements)"

DISTINCT_READINGS = f"SELECT * FROM {_DISTINCT_READINGS}"

KEY_STATS = f"""
SELECT key, count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       min(value) FILTER (WHERE NOT isnan(value)) AS lo,
       max(value) FILTER (WHERE NOT isnan(value)) AS hi,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean
FROM {_DISTINCT_READINGS} GROUP BY key
"""

DEDUPLICATED_MEAN_PER_KEY = f"""
SELECT key, avg(value) AS mean, count(*) AS readings FROM {_DISTINCT_READINGS} GROUP BY key
"""

HOURLY_MEAN_PER_KEY = f"""
SELECT key, date_trunc('hour', recorded_at) AS window_start, count(*) AS readings, avg(value) AS mean
FROM {_DISTINCT_READINGS} GROUP BY key, date_trunc('hour', recorded_at)
"""

LATE_ARRIVALS = f"""
SELECT reading_id, key,
       CAST(floor((epoch_us(ingested_at) - epoch_us(recorded_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM {_DISTINCT_READINGS}
WHERE epoch_us(ingested_at) - epoch_us(recorded_at) > 3600000000
"""

# -- streaming results once every input has arrived ------------------------------------------------

STREAMED_ROW_TOP_CELLS = """
SELECT i, place, j, v FROM (
  SELECT i, j, v, CAST(row_number() OVER (PARTITION BY i ORDER BY round(v, 6) DESC, j) AS INTEGER) AS place
  FROM (SELECT m.i, n.j, sum(m.v * n.v) AS v
        FROM lhs_entries m JOIN rhs_entries n ON m.j = n.i GROUP BY m.i, n.j)
  WHERE v IS NOT NULL AND NOT isnan(v))
WHERE place <= 3
"""

STREAMED_MEAN_PER_KEY = f"""
SELECT key, count(*) AS readings, avg(value) AS mean FROM {_DISTINCT_READINGS} GROUP BY key
"""

STREAMED_HOURLY_MEAN_WITHOUT_LATE = f"""
SELECT key, date_trunc('hour', recorded_at) AS window_start, count(*) AS readings, avg(value) AS mean
FROM {_DISTINCT_READINGS}
WHERE epoch_us(ingested_at) - epoch_us(recorded_at) <= 7200000000
GROUP BY key, date_trunc('hour', recorded_at)
"""

STREAMED_LINE_VERDICTS = JUDGED_LINES_CTE + """
SELECT line_id, path, line_no, reason IS NULL AS accepted, reason FROM judged
"""

NEAREST_USABLE_READINGS = f"""
WITH readings AS (SELECT *, value IS NOT NULL AND NOT isnan(value) AS usable FROM {_DISTINCT_READINGS}),
filled AS (
  SELECT b.reading_id,
         arg_min({{'value': u.value, 'id': u.reading_id}},
                 {{'away': abs(epoch_us(b.recorded_at) - epoch_us(u.recorded_at)), 'at': u.recorded_at, 'id': u.reading_id}}) AS source
  FROM readings b JOIN readings u ON b.key = u.key AND u.usable AND NOT b.usable GROUP BY b.reading_id)
SELECT r.reading_id, r.key, CASE WHEN r.usable THEN r.value ELSE f.source.value END AS value,
       CASE WHEN r.usable THEN r.reading_id ELSE f.source.id END AS source_id
FROM readings r LEFT JOIN filled f USING (reading_id)
"""

LARGEST_LEVEL_SHIFTS = f"""
WITH r AS (SELECT key, value, recorded_at, row_number() OVER (PARTITION BY key ORDER BY recorded_at, reading_id) AS t,
                  count(*) OVER (PARTITION BY key) AS n
           FROM {_DISTINCT_READINGS} WHERE value IS NOT NULL AND NOT isnan(value)),
moves AS (SELECT a.key, a.t, sum(sign(b.value - a.value)) AS move FROM r a JOIN r b ON a.key = b.key GROUP BY a.key, a.t),
splits AS (SELECT key, t, sum(move) OVER (PARTITION BY key ORDER BY t) AS u FROM moves),
best AS (SELECT s.key, arg_min({{'t': s.t, 'u': s.u}}, {{'size': -abs(s.u), 't': s.t}}) AS b
         FROM splits s JOIN r ON s.key = r.key AND s.t = r.t WHERE s.t < r.n GROUP BY s.key)
SELECT r.key, min(CASE WHEN r.t = b.t + 1 THEN recorded_at END) AS shifted_at, CAST(any_value(b.u) AS BIGINT) AS statistic,
       least(1, 2 * exp(-6 * any_value(b.u) ** 2 / (any_value(n) ** 3 + any_value(n) ** 2))) AS p_value,
       avg(value) FILTER (r.t <= b.t) AS mean_before, avg(value) FILTER (r.t > b.t) AS mean_after
FROM r JOIN best ON r.key = best.key GROUP BY r.key
"""

STREAMED_SESSIONS = f"""
WITH marked AS (
  SELECT key, recorded_at, reading_id,
         CASE WHEN epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER w) <= 86400000000 THEN 0 ELSE 1 END AS starts
  FROM {_DISTINCT_READINGS} WINDOW w AS (PARTITION BY key ORDER BY recorded_at, reading_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY recorded_at, reading_id) AS number FROM marked)
SELECT key, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS readings
FROM numbered GROUP BY key, number
"""

# Query name -> reference SQL.
BY_QUERY = {
    "validate_landing_lines": VALIDATE_LANDING_LINES,
    "landing_file_report": LANDING_FILE_REPORT,
    "read_matrix_lines": READ_MATRIX_LINES,
    "read_adjacency_lines": READ_ADJACENCY_LINES,
    "read_employee_lines": READ_EMPLOYEE_LINES,
    "read_department_lines": READ_DEPARTMENT_LINES,
    "read_measurement_lines": READ_MEASUREMENT_LINES,
    "stage_entries_round_trip": STAGED_ENTRIES,
    "write_entries_tuple_lines": TUPLE_LINES_OF_N,
    "format_join_rows": DOUBLE_SPACE_JOIN_LINES,
    "sort_cells": SORTED_CELLS,
    "partial_products": PARTIAL_PRODUCTS,
    "sum_cells": SUMMED_CELLS,
    "matmul": PRODUCT_CELLS,
    "matmul_vector": MATRIX_VECTOR_CELLS,
    "gram_matrix": GRAM_CELLS,
    "row_sums": ROW_SUMS,
    "column_sums": COLUMN_SUMS,
    "matrix_profile": MATRIX_PROFILE,
    "frobenius_norm": FROBENIUS_NORM,
    "matmul_row_top_cells": PRODUCT_ROW_TOP_CELLS,
    "merge_landed_matrix_lines": UPDATED_PRODUCT_CELLS,
    "recommended_columns_per_row": RECOMMENDED_COLUMNS,
    "invalid_matrix_entries": INVALID_MATRIX_ENTRIES,
    "init_labels": INITIAL_LABELS,
    "neighbor_edges": NEIGHBOR_EDGES,
    "label_candidates": LABEL_CANDIDATES,
    "min_label_round": ONE_ROUND_LABELS,
    "label_sizes_one_round": ONE_ROUND_LABEL_SIZES,
    "propagate_labels": FIVE_ROUND_LABELS,
    "component_sizes": FIVE_ROUND_SIZES,
    "connected_components": CONVERGED_LABELS,
    "component_sizes_converged": CONVERGED_SIZES,
    "component_size_histogram": CONVERGED_SIZE_HISTOGRAM,
    "component_edge_counts": CONVERGED_EDGE_COUNTS,
    "merged_adjacency": MERGED_ADJACENCY,
    "out_degrees": OUT_DEGREES,
    "in_degrees": IN_DEGREES,
    "degree_histogram": DEGREE_HISTOGRAM,
    "dangling_vertices": DANGLING_VERTICES,
    "duplicate_vertex_lines": DUPLICATE_VERTEX_LINES,
    "symmetrized_edges": SYMMETRIZED_EDGES,
    "undirected_components": UNDIRECTED_COMPONENTS,
    "two_hop_path_counts": TWO_HOP_PATH_COUNTS,
    "three_hop_path_counts": THREE_HOP_PATH_COUNTS,
    "triangle_counts": TRIANGLE_COUNTS,
    "graph_profile": GRAPH_PROFILE,
    "inner_join_departments": EMPLOYEE_DEPARTMENT_PAIRS,
    "department_headcount": DEPARTMENT_HEADCOUNT,
    "employees_without_department": EMPLOYEES_WITHOUT_DEPARTMENT,
    "duplicate_department_numbers": DUPLICATE_DEPARTMENT_NUMBERS,
    "group_mean": MEAN_PER_KEY,
    "dedup_measurements": DISTINCT_READINGS,
    "key_stats": KEY_STATS,
    "mean_per_key_deduped": DEDUPLICATED_MEAN_PER_KEY,
    "hourly_mean_per_key": HOURLY_MEAN_PER_KEY,
    "late_arrivals": LATE_ARRIVALS,
    "nearest_reading_in_time": NEAREST_USABLE_READINGS,
    "level_shifts_per_key": LARGEST_LEVEL_SHIFTS,
    "streaming_mean_per_key": STREAMED_MEAN_PER_KEY,
    "streaming_hourly_mean_with_lateness": STREAMED_HOURLY_MEAN_WITHOUT_LATE,
    "streaming_reporting_sessions": STREAMED_SESSIONS,
    "streaming_component_sizes": CONVERGED_SIZES,
    "streaming_load_landing_lines": STREAMED_LINE_VERDICTS,
}
