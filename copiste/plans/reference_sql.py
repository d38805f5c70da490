"""Reference SQL for the result-side jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, with the tables registered as
views under their own names (exams, result_files, result_lines). The tests run both and
compare the rows. The SQL shares one prefix that decides current uploads and parses the
export lines; it is kept simple rather than fast.
"""

from __future__ import annotations

from copiste.functions.text import WHITESPACE

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _plain(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END"


def _code_key(expr: str) -> str:
    return f"nullif(upper({_strip(expr)}), '')"


_CURRENT_RESULTS = """
result_uploads AS (
  SELECT file_id, exam_id, file_name, uploaded_at,
         first_value(file_id) OVER (PARTITION BY exam_id, file_name
                                    ORDER BY uploaded_at DESC, file_id DESC) AS current_id
  FROM result_files),
current_results AS (
  SELECT file_id, exam_id, uploaded_at FROM result_uploads WHERE file_id = current_id)"""

_SPLIT = """list_transform(
      regexp_extract_all(';' || {line}, ';((?:"(?:[^"]|"")*"|[^;"]+|")*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)"""

_PARSE = (
    """
file_lines AS (
  SELECT l.file_id, l.line_no,
         CASE WHEN l.line_no = 0 THEN regexp_replace(regexp_replace(l.text, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(l.text, '\\r$', '') END AS t
  FROM result_lines l JOIN {files} f ON f.file_id = l.file_id),
split_lines AS (
  SELECT file_id, line_no, t, """
    + _SPLIT.format(line="t")
    + """ AS fields FROM file_lines),
heads AS (
  SELECT file_id, fields AS header FROM split_lines
  WHERE line_no = 0 AND list_contains(fields, 'A:Code') AND list_contains(fields, 'Code')
    AND list_contains(fields, 'Nom') AND list_contains(fields, 'Note')),
{name} AS (
  SELECT f.exam_id, s.file_id, CAST(s.line_no AS INTEGER) AS line_no,
         nullif(s.fields[list_position(h.header, 'A:Code')], '') AS read_code,
         nullif(s.fields[list_position(h.header, 'Code')], '') AS code,
         nullif(s.fields[list_position(h.header, 'Nom')], '') AS name,
         nullif(s.fields[list_position(h.header, 'Note')], '') AS grade_text,
         len(s.fields) <> len(h.header) AS malformed,
         f.uploaded_at
  FROM split_lines s JOIN heads h ON h.file_id = s.file_id JOIN {files} f ON f.file_id = s.file_id
  WHERE s.line_no >= 1 AND s.t <> '')"""
)

PAPERS_PREFIX = (
    "WITH"
    + _CURRENT_RESULTS
    + ","
    + _PARSE.format(files="current_results", name="raw_papers")
    + """,
papers AS (SELECT *, """
    + _plain("grade_text")
    + """ AS grade FROM raw_papers),
cleaned AS (SELECT *, CASE WHEN read_code = 'NONE' THEN 'unidentified' END AS reason FROM papers),
clean AS (SELECT * FROM cleaned WHERE reason IS NULL),
keyed AS (
  SELECT *, """
    + _code_key("read_code")
    + """ AS code_key,
         row_number() OVER (PARTITION BY exam_id, """
    + _code_key("read_code")
    + """ ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) AS from_last
  FROM clean),
lookup AS (
  SELECT exam_id, code_key,
         max(CASE WHEN from_last = 1 THEN grade END) AS grade,
         max(CASE WHEN from_last = 1 THEN file_id END) AS source_file_id,
         max(CASE WHEN from_last = 1 THEN line_no END) AS source_line_no,
         count(*) AS n_papers,
         count(DISTINCT coalesce(CAST(grade AS VARCHAR), 'null')) > 1 AS grades_differ
  FROM keyed WHERE code_key IS NOT NULL GROUP BY exam_id, code_key),
pass_counts AS (
  SELECT exam_id, count(*) AS n_clean, count(*) FILTER (WHERE grade >= 10) AS n_pass
  FROM clean GROUP BY exam_id),
bonus_steps AS (SELECT unnest([0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]::DOUBLE[]) AS bonus),
bonused AS (
  SELECT c.exam_id, b.bonus,
         CASE WHEN c.grade IS NOT NULL AND b.bonus > 0 THEN least(c.grade + b.bonus, CAST(20.0 AS DOUBLE)) ELSE c.grade END AS grade
  FROM clean c, bonus_steps b)
"""
)


def _percent(num: str, den: str) -> str:
    return f"round_even(CAST(10000.0 AS DOUBLE) * {num} / nullif({den}, 0), 0) / 100"


def _is_number_equal(a: str, b: str) -> str:
    return f"coalesce({_plain(a)} = {_plain(b)}, false)"


PARSE_RESULT_LINES_SQL = PAPERS_PREFIX + """
SELECT exam_id, file_id, line_no, read_code, code, name, grade, malformed FROM papers"""

RESULTS_CLEAN_AND_QUARANTINE_SQL = PAPERS_PREFIX + """
SELECT exam_id, file_id, line_no, read_code, code, name, grade, reason FROM cleaned"""

SPLIT_INCOMPLETE_SQL = PAPERS_PREFIX + """
SELECT exam_id, file_id, line_no, read_code, code, grade,
       CASE WHEN read_code = 'NONE' OR read_code IS NULL OR grade IS NULL THEN 'incomplete' END AS reason
FROM papers"""

SPLIT_CODE_MISMATCH_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, file_id, line_no, read_code, code, grade,
       CASE WHEN read_code = 'NONE' THEN 'unidentified'
            WHEN NOT {_is_number_equal('read_code', 'code')} THEN 'mismatch' END AS reason
FROM papers"""

STRICT_RESULTS_CLEANING_SQL = PAPERS_PREFIX + """
SELECT exam_id, file_id, line_no, read_code,
       CASE WHEN reason IS NULL THEN read_code ELSE code END AS code, grade, reason
FROM (SELECT *, CASE WHEN read_code = 'NONE' OR read_code IS NULL OR grade IS NULL THEN 'incomplete'
                     WHEN NOT regexp_full_match(read_code, '0|-?[1-9][0-9]*') THEN 'noncanonical' END AS reason
      FROM papers)"""

ANOMALY_WORKBOOKS_BY_REASON_SQL = PAPERS_PREFIX + f"""
SELECT * FROM (
  SELECT exam_id,
         CASE WHEN read_code = 'NONE' THEN 'unidentified'
              WHEN NOT {_is_number_equal('read_code', 'code')} THEN 'mismatch' END AS reason,
         file_id, line_no, read_code, code, name, grade
  FROM papers) WHERE reason IS NOT NULL"""

RESULTS_NULL_AUDIT_SQL = PAPERS_PREFIX + """
SELECT exam_id, file_id, count(*) AS n_papers,
       count(*) FILTER (WHERE read_code IS NULL) AS n_null_read_code,
       count(*) FILTER (WHERE code IS NULL) AS n_null_code,
       count(*) FILTER (WHERE grade IS NULL) AS n_null_grade,
       count(*) FILTER (WHERE grade_text IS NOT NULL AND grade IS NULL) AS n_unparsed_grade,
       count(*) FILTER (WHERE malformed) AS n_malformed,
       count(*) FILTER (WHERE grade > 20) AS n_over_20
FROM papers GROUP BY exam_id, file_id"""

RESULTS_DECIMAL_COMMA_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, file_id, line_no, read_code, code,
       CASE WHEN regexp_full_match({_strip('grade_text')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({_strip('grade_text')} AS DOUBLE)
            WHEN regexp_full_match({_strip('grade_text')}, '[+-]?[0-9]+(,[0-9]+)?')
            THEN CAST(replace({_strip('grade_text')}, ',', '.') AS DOUBLE) END AS grade
FROM papers"""

RESULTS_PREVIEW_SQL = PAPERS_PREFIX + """
SELECT * FROM (
  SELECT exam_id, CAST(row_number() OVER (PARTITION BY exam_id ORDER BY uploaded_at, file_id, line_no) AS INTEGER) AS rank,
         file_id, line_no, read_code, code, name, grade
  FROM clean) WHERE rank <= 10"""

GRADE_LOOKUP_SQL = PAPERS_PREFIX + """
SELECT exam_id, code_key, grade, source_file_id, source_line_no, n_papers FROM lookup"""

REPEATED_PAPERS_SQL = PAPERS_PREFIX + """
SELECT exam_id, code_key, n_papers, grade AS last_grade, grades_differ FROM lookup WHERE n_papers > 1"""

PASS_RATE_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, n_clean, n_pass, {_percent('n_pass', 'n_clean')} AS pass_rate FROM pass_counts"""

GRADING_COVERAGE_SQL = PAPERS_PREFIX + """
SELECT exam_id, count(*) AS found, count(grade) AS graded, count(*) FILTER (WHERE grade IS NULL) AS missing_grade
FROM clean GROUP BY exam_id"""

GRADE_DISTRIBUTION_SQL = PAPERS_PREFIX + """
SELECT exam_id, grade, count(*) AS n FROM clean WHERE grade IS NOT NULL GROUP BY exam_id, grade"""

GRADE_FREQUENCY_RANKING_SQL = PAPERS_PREFIX + """
SELECT exam_id, CAST(row_number() OVER (PARTITION BY exam_id ORDER BY n DESC, grade ASC) AS INTEGER) AS rank, grade, n
FROM (SELECT exam_id, grade, count(*) AS n FROM clean WHERE grade IS NOT NULL GROUP BY exam_id, grade)"""

DISTINCT_GRADES_SQL = PAPERS_PREFIX + """
SELECT exam_id, grade, CAST(row_number() OVER (PARTITION BY exam_id ORDER BY f_at, f_file, f_line) AS INTEGER) AS first_seen
FROM (SELECT exam_id, grade, arg_min(uploaded_at, (uploaded_at, file_id, line_no)) AS f_at,
             arg_min(file_id, (uploaded_at, file_id, line_no)) AS f_file,
             arg_min(line_no, (uploaded_at, file_id, line_no)) AS f_line
      FROM clean GROUP BY exam_id, grade)"""

BONUS_IMPACT_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, bonus, n_clean, n_pass, {_percent('n_pass', 'n_clean')} AS pass_rate
FROM (SELECT exam_id, bonus, count(*) AS n_clean, count(*) FILTER (WHERE grade >= 10) AS n_pass
      FROM bonused GROUP BY exam_id, bonus)"""

BONUS_DISTRIBUTION_SQL = PAPERS_PREFIX + """
SELECT exam_id, bonus, grade, count(*) AS n FROM bonused WHERE grade IS NOT NULL GROUP BY exam_id, bonus, grade"""

BONUS_TO_TARGET_SQL = PAPERS_PREFIX + f"""
, impact AS (
  SELECT exam_id, bonus, {_percent('n_pass', 'n_clean')} AS pass_rate
  FROM (SELECT exam_id, bonus, count(*) AS n_clean, count(*) FILTER (WHERE grade >= 10) AS n_pass
        FROM bonused GROUP BY exam_id, bonus))
SELECT exam_id,
       min(bonus) FILTER (WHERE pass_rate >= 50) AS bonus,
       arg_min(pass_rate, bonus) FILTER (WHERE pass_rate >= 50) AS pass_rate,
       max(pass_rate) FILTER (WHERE bonus = 0) AS base_rate
FROM impact GROUP BY exam_id"""

ANOMALY_RATES_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, papers, unidentified, mismatch, incomplete,
       {_percent('unidentified', 'papers')} AS unidentified_pct,
       {_percent('mismatch', 'papers')} AS mismatch_pct,
       {_percent('incomplete', 'papers')} AS incomplete_pct
FROM (SELECT exam_id, count(*) AS papers,
             count(*) FILTER (WHERE read_code = 'NONE') AS unidentified,
             count(*) FILTER (WHERE read_code IS DISTINCT FROM 'NONE' AND NOT {_is_number_equal('read_code', 'code')}) AS mismatch,
             count(*) FILTER (WHERE read_code = 'NONE' OR read_code IS NULL OR grade IS NULL) AS incomplete
      FROM papers GROUP BY exam_id)"""

DEPARTMENT_PASS_RATES_SQL = PAPERS_PREFIX + f"""
SELECT department, session, count(*) AS n_exams, sum(n_clean)::BIGINT AS n_clean, sum(n_pass)::BIGINT AS n_pass,
       {_percent('sum(n_pass)', 'sum(n_clean)')} AS pass_rate
FROM pass_counts JOIN exams USING (exam_id) GROUP BY department, session"""

CURRENT_UPLOADS_SQL = """
WITH uploads AS (
  SELECT 'roster' AS kind, file_id, exam_id, file_name, uploaded_at FROM roster_files
  UNION ALL
  SELECT 'results' AS kind, file_id, exam_id, file_name, uploaded_at FROM result_files),
marked AS (
  SELECT *, first_value(file_id) OVER (PARTITION BY kind, exam_id, file_name
                                       ORDER BY uploaded_at DESC, file_id DESC) AS current_id
  FROM uploads)
SELECT kind, file_id, exam_id, file_name, uploaded_at, file_id = current_id AS is_current,
       CASE WHEN file_id <> current_id THEN current_id END AS superseded_by
FROM marked"""

EXAM_FILE_PAIRS_SQL = """
WITH uploads AS (
  SELECT 'roster' AS kind, file_id, exam_id, file_name, uploaded_at FROM roster_files
  UNION ALL
  SELECT 'results' AS kind, file_id, exam_id, file_name, uploaded_at FROM result_files),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, exam_id, file_name
                                             ORDER BY uploaded_at DESC, file_id DESC) AS rn FROM uploads)
  WHERE rn = 1)
SELECT e.exam_id,
       count(c.file_id) FILTER (WHERE c.kind = 'roster') AS roster_files_n,
       count(c.file_id) FILTER (WHERE c.kind = 'results') AS result_files_n,
       max(c.uploaded_at) FILTER (WHERE c.kind = 'roster') AS last_roster_upload,
       max(c.uploaded_at) FILTER (WHERE c.kind = 'results') AS last_result_upload,
       count(c.file_id) FILTER (WHERE c.kind = 'roster') > 0
         AND count(c.file_id) FILTER (WHERE c.kind = 'results') > 0 AS ready
FROM exams e LEFT JOIN cur c ON c.exam_id = e.exam_id GROUP BY e.exam_id"""

LATE_RESULT_UPLOADS_SQL = """
SELECT r.file_id, r.exam_id,
       (epoch_us(r.uploaded_at) - epoch_us(e.exam_date)) / 86400000000.0 AS delay_days,
       (epoch_us(r.uploaded_at) - epoch_us(e.exam_date)) / 86400000000.0 > 14 AS late
FROM result_files r LEFT JOIN exams e ON e.exam_id = r.exam_id"""

RESULT_HEADER_LAYOUTS_SQL = (
    "WITH"
    + _CURRENT_RESULTS
    + """,
heads AS (
  SELECT l.file_id, """
    + _SPLIT.format(line="regexp_replace(regexp_replace(l.text, '\\r$', ''), '^\\x{FEFF}', '')")
    + """ AS header
  FROM result_lines l JOIN current_results c ON c.file_id = l.file_id WHERE l.line_no = 0)
SELECT array_to_string(header, ';') AS layout, count(*) AS n_files,
       bool_and(list_contains(header, 'A:Code') AND list_contains(header, 'Code')
                AND list_contains(header, 'Nom') AND list_contains(header, 'Note')) AS has_required
FROM heads GROUP BY array_to_string(header, ';')"""
)

ALL_PAPERS_PREFIX = (
    "WITH"
    + _CURRENT_RESULTS
    + """,
all_results AS (SELECT file_id, exam_id, uploaded_at FROM result_files),"""
    + _PARSE.format(files="all_results", name="raw_all")
    + """,
all_papers AS (SELECT *, """
    + _plain("grade_text")
    + """ AS grade FROM raw_all)
"""
)

RESULTS_REUPLOAD_CHANGES_SQL = ALL_PAPERS_PREFIX + """
, per_file AS (
  SELECT file_id, code_key, grade FROM (
    SELECT file_id, grade, """ + _code_key("read_code") + """ AS code_key,
           row_number() OVER (PARTITION BY file_id, """ + _code_key("read_code") + """ ORDER BY line_no DESC) AS from_last
    FROM all_papers WHERE read_code IS DISTINCT FROM 'NONE')
  WHERE from_last = 1 AND code_key IS NOT NULL),
pairs AS (SELECT exam_id, file_id AS old_file_id, current_id AS new_file_id FROM result_uploads WHERE file_id <> current_id),
old_side AS (SELECT p.*, f.code_key, f.grade AS old_grade FROM pairs p JOIN per_file f ON f.file_id = p.old_file_id),
new_side AS (SELECT p.*, f.code_key, f.grade AS new_grade FROM pairs p JOIN per_file f ON f.file_id = p.new_file_id)
SELECT coalesce(o.exam_id, n.exam_id) AS exam_id, coalesce(o.old_file_id, n.old_file_id) AS old_file_id,
       coalesce(o.new_file_id, n.new_file_id) AS new_file_id, coalesce(o.code_key, n.code_key) AS code_key,
       CASE WHEN n.code_key IS NULL THEN 'removed' WHEN o.code_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.old_grade, n.new_grade
FROM old_side o FULL OUTER JOIN new_side n
  ON o.old_file_id = n.old_file_id AND o.code_key = n.code_key
WHERE o.code_key IS NULL OR n.code_key IS NULL OR o.old_grade IS DISTINCT FROM n.new_grade"""

RESULT_FILE_STATUS_SQL = PAPERS_PREFIX + """
, line_stats AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE line_no >= 1 AND regexp_replace(text, '\\r$', '') <> '') AS n_data
  FROM result_lines GROUP BY file_id),
all_heads AS (
  SELECT file_id, """ + _SPLIT.format(line="regexp_replace(regexp_replace(text, '\\r$', ''), '^\\x{FEFF}', '')") + """ AS header
  FROM result_lines WHERE line_no = 0),
paper_stats AS (SELECT file_id, count(*) AS n_papers, count(*) FILTER (WHERE malformed) AS n_malformed FROM papers GROUP BY file_id),
marked AS (
  SELECT u.file_id, u.exam_id, u.file_id = u.current_id AS is_current, coalesce(s.n_lines, 0) AS n_lines, s.n_data,
         h.header, p.n_papers, p.n_malformed,
         list_filter(['A:Code', 'Code', 'Nom', 'Note'], lambda x: NOT list_contains(coalesce(h.header, []::VARCHAR[]), x)) AS absent
  FROM result_uploads u LEFT JOIN line_stats s ON s.file_id = u.file_id
       LEFT JOIN all_heads h ON h.file_id = u.file_id LEFT JOIN paper_stats p ON p.file_id = u.file_id),
statused AS (
  SELECT *, CASE WHEN NOT is_current THEN 'superseded' WHEN n_lines = 0 THEN 'no_lines'
                 WHEN len(absent) > 0 THEN 'missing_columns' WHEN n_data = 0 THEN 'no_data' ELSE 'ok' END AS status
  FROM marked)
SELECT file_id, exam_id, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ', ') END AS missing,
       n_lines,
       CASE WHEN status = 'ok' THEN coalesce(n_papers, 0) ELSE 0 END AS n_papers,
       CASE WHEN status = 'ok' THEN coalesce(n_malformed, 0) ELSE 0 END AS n_malformed
FROM statused"""


def _csv(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN '' WHEN regexp_matches({expr}, '[;\"\\r\\n]') "
        f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END"
    )


_GRADE_TEXT = "CASE WHEN grade = floor(grade) AND abs(grade) < 1e15 THEN CAST(CAST(grade AS BIGINT) AS VARCHAR) ELSE CAST(grade AS VARCHAR) END"

CLEAN_RESULTS_CSV_LINES_SQL = PAPERS_PREFIX + f"""
SELECT exam_id, 0 AS line_no, 'A:Code;Code;Nom;Note' AS text FROM clean GROUP BY exam_id
UNION ALL
SELECT exam_id, CAST(row_number() OVER (PARTITION BY exam_id ORDER BY uploaded_at, file_id, line_no) AS INTEGER) AS line_no,
       {_csv('read_code')} || ';' || {_csv('code')} || ';' || {_csv('name')} || ';' || {_csv(_GRADE_TEXT)} AS text
FROM clean"""


# Job name and the SQL that states its result.
REFERENCE_SQL = {
    "parse_result_lines": PARSE_RESULT_LINES_SQL,
    "results_clean_and_quarantine": RESULTS_CLEAN_AND_QUARANTINE_SQL,
    "split_incomplete": SPLIT_INCOMPLETE_SQL,
    "split_code_mismatch": SPLIT_CODE_MISMATCH_SQL,
    "strict_results_cleaning": STRICT_RESULTS_CLEANING_SQL,
    "anomaly_workbooks_by_reason": ANOMALY_WORKBOOKS_BY_REASON_SQL,
    "results_null_audit": RESULTS_NULL_AUDIT_SQL,
    "results_decimal_comma": RESULTS_DECIMAL_COMMA_SQL,
    "results_preview": RESULTS_PREVIEW_SQL,
    "grade_lookup": GRADE_LOOKUP_SQL,
    "repeated_papers": REPEATED_PAPERS_SQL,
    "pass_rate": PASS_RATE_SQL,
    "grading_coverage": GRADING_COVERAGE_SQL,
    "grade_distribution": GRADE_DISTRIBUTION_SQL,
    "grade_frequency_ranking": GRADE_FREQUENCY_RANKING_SQL,
    "distinct_grades": DISTINCT_GRADES_SQL,
    "bonus_impact": BONUS_IMPACT_SQL,
    "bonus_distribution": BONUS_DISTRIBUTION_SQL,
    "bonus_to_target": BONUS_TO_TARGET_SQL,
    "anomaly_rates": ANOMALY_RATES_SQL,
    "department_pass_rates": DEPARTMENT_PASS_RATES_SQL,
    "current_uploads": CURRENT_UPLOADS_SQL,
    "exam_file_pairs": EXAM_FILE_PAIRS_SQL,
    "late_result_uploads": LATE_RESULT_UPLOADS_SQL,
    "result_header_layouts": RESULT_HEADER_LAYOUTS_SQL,
    "results_reupload_changes": RESULTS_REUPLOAD_CHANGES_SQL,
    "result_file_status": RESULT_FILE_STATUS_SQL,
}
