"""Reference SQL for the batch plans, written for DuckDB over the input tables as views.

Each constant states what one plan returns in the plainest way available,
independently of the Spark implementation: depth is found by expanding every
covered base and counting, FASTA headers by an as-of join, and so on.  Tests
run these statements on small inputs and compare them with the Spark plans.
"""

from __future__ import annotations

# Shared definitions, prefixed to the statements below.

_RUNS = """
runs AS (
  SELECT run_id, regexp_replace(run_root, '/+$', '') AS run_root, sample_sheet, genome, region_file,
         COALESCE(threshold, 30) AS threshold, COALESCE(max_depth, 400) AS max_depth, submitted_at
  FROM seq_runs
)"""

_SHEETS = """
hdr_lines AS (
  SELECT r.run_id, s.cells AS names_raw,
         list_transform(s.cells, lambda x: replace(regexp_replace(lower(x), '^\\s+|\\s+$', '', 'g'), ' ', '_')) AS names
  FROM seq_runs r JOIN sample_sheets s ON s.sheet_path = r.sample_sheet AND s.line_no = 0
),
data_lines AS (
  SELECT r.run_id, s.line_no, s.cells
  FROM seq_runs r JOIN sample_sheets s ON s.sheet_path = r.sample_sheet AND s.line_no >= 1
),
scanned AS (
  SELECT d.run_id, CAST(d.line_no AS INTEGER) AS sheet_ord,
         CASE WHEN list_position(h.names, 'barcode') IS NOT NULL THEN d.cells[list_position(h.names, 'barcode')] END AS barcode,
         CASE WHEN list_position(h.names, 'sample_id') IS NOT NULL THEN d.cells[list_position(h.names, 'sample_id')] END AS sample_id,
         CASE WHEN list_position(h.names, 'reference') IS NOT NULL THEN d.cells[list_position(h.names, 'reference')] END AS reference
  FROM data_lines d LEFT JOIN hdr_lines h USING (run_id)
),
clean AS (
  SELECT run_id, sheet_ord,
         replace(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g'), ' ', '') AS barcode, sample_id, reference
  FROM scanned WHERE sample_id IS NOT NULL
)"""

_CONTIGS = """
headers AS (
  SELECT fasta_path, line_no AS hl, regexp_extract(line, '^>(\\S*)', 1) AS contig,
         NULLIF(regexp_replace(regexp_extract(line, '^>\\S*\\s+(.*)$', 1), '^\\s+|\\s+$', '', 'g'), '') AS description,
         CAST(row_number() OVER (PARTITION BY fasta_path ORDER BY line_no) AS INTEGER) AS contig_ord
  FROM genome_lines WHERE starts_with(line, '>')
),
seq_lines AS (
  SELECT g.fasta_path, h.contig, h.contig_ord, g.line_no, regexp_replace(g.line, '\\s+$', '') AS bases
  FROM genome_lines g ASOF JOIN headers h ON g.fasta_path = h.fasta_path AND g.line_no > h.hl
  WHERE NOT starts_with(g.line, '>')
),
contigs AS (
  SELECT h.fasta_path, h.contig, h.description, h.contig_ord,
         CAST(COALESCE((SELECT sum(length(s.bases)) FROM seq_lines s
                        WHERE s.fasta_path = h.fasta_path AND s.contig_ord = h.contig_ord), 0) AS BIGINT) AS length
  FROM headers h
)"""

_DEPTH = """
aln AS (
  SELECT row_number() OVER () AS rid, * FROM alignments
),
counted AS (
  SELECT * FROM aln WHERE (flag & 1796) = 0 AND contig <> '*'
),
tok AS (
  SELECT rid, run_id, barcode, source_file, read_id, flag, contig, pos, cigar, unnest(l) AS t,
         generate_subscripts(l, 1) AS op_idx
  FROM (SELECT *, regexp_extract_all(cigar, '\\d+[MIDNSHP=X]') AS l FROM counted)
),
steps AS (
  SELECT *, CAST(left(t, length(t) - 1) AS BIGINT) AS n, right(t, 1) AS op FROM tok
),
placed AS (
  SELECT *, CAST(pos + COALESCE(sum(CASE WHEN op IN ('M', '=', 'X', 'D', 'N') THEN n ELSE 0 END)
               OVER (PARTITION BY rid ORDER BY op_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lo
  FROM steps
),
covers AS (
  SELECT rid, run_id, barcode, source_file, read_id, flag, contig, pos, cigar, op_idx, lo, lo + n AS hi
  FROM placed WHERE op IN ('M', '=', 'X') AND n > 0
),
per_base AS (
  SELECT run_id, barcode, contig, p AS pos, count(*) AS depth
  FROM covers, generate_series(lo, hi - 1) AS g(p)
  GROUP BY ALL
),
samples AS (
  SELECT run_id, barcode, min(ref_id) AS ref_id FROM alignments GROUP BY ALL
),
dense AS (
  SELECT s.run_id, s.barcode, c.contig, c.contig_ord, p AS pos, CAST(COALESCE(b.depth, 0) AS BIGINT) AS depth
  FROM samples s JOIN contigs c ON c.fasta_path = s.ref_id, generate_series(1, c.length) AS g(p)
  LEFT JOIN per_base b ON b.run_id = s.run_id AND b.barcode = s.barcode AND b.contig = c.contig AND b.pos = p
),
stats AS (
  SELECT d.run_id, d.barcode, COALESCE(r.threshold, 30) AS threshold, count(*) AS genome_length,
         sum(d.depth) AS depth_sum,
         count(*) FILTER (WHERE d.depth >= COALESCE(r.threshold, 30)) AS at_threshold
  FROM dense d LEFT JOIN runs r USING (run_id)
  GROUP BY ALL
),
rounded AS (
  SELECT *, ((200 * depth_sum + genome_length) // (2 * genome_length)) / 100.0 AS mean_coverage,
         ((200 * 100 * at_threshold + genome_length) // (2 * genome_length)) / 100.0 AS percent_over_threshold
  FROM stats
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


FILTER_ALIGNMENTS_SQL = """
SELECT * FROM alignments WHERE (flag & 1796) = 0 AND contig <> '*'
"""

ALIGNED_BLOCKS_SQL = _with(_DEPTH.split("per_base AS")[0].rstrip().rstrip(","), """
flagged AS (
  SELECT *, CASE WHEN lag(hi) OVER (PARTITION BY rid ORDER BY op_idx) = lo THEN 0 ELSE 1 END AS new_block
  FROM covers
),
numbered AS (
  SELECT *, sum(new_block) OVER (PARTITION BY rid ORDER BY op_idx) AS block_ord FROM flagged
)""") + """
SELECT run_id, barcode, source_file, read_id, flag, contig, pos, cigar, CAST(block_ord AS INTEGER) AS block_ord,
       min(lo) AS lo, max(hi) AS hi
FROM numbered GROUP BY rid, run_id, barcode, source_file, read_id, flag, contig, pos, cigar, block_ord
"""

BASE_DEPTH_SQL = _with(_DEPTH.split("samples AS")[0].rstrip().rstrip(","), """
marked AS (
  SELECT *, CASE WHEN lag(pos) OVER w = pos - 1 AND lag(depth) OVER w = depth THEN 0 ELSE 1 END AS brk
  FROM per_base WINDOW w AS (PARTITION BY run_id, barcode, contig ORDER BY pos)
),
grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY run_id, barcode, contig ORDER BY pos) AS seg FROM marked
)""") + """
SELECT run_id, barcode, contig, min(pos) AS start, max(pos) AS stop, CAST(any_value(depth) AS BIGINT) AS depth
FROM grouped GROUP BY run_id, barcode, contig, seg
"""

_STATS_PREFIX = _with(_RUNS, _CONTIGS, _DEPTH)

DENSE_DEPTH_SQL = _STATS_PREFIX + "SELECT run_id, barcode, contig, pos, depth FROM dense"

MEAN_COVERAGE_SQL = _STATS_PREFIX + """
SELECT run_id, barcode, genome_length, CAST(depth_sum AS BIGINT) AS depth_sum, mean_coverage FROM rounded"""

COVERAGE_BREADTH_SQL = _STATS_PREFIX + """
SELECT run_id, barcode, CAST(threshold AS INTEGER) AS threshold, genome_length, at_threshold,
       percent_over_threshold FROM rounded"""

ROUND_STATS_SQL = _STATS_PREFIX + """
SELECT run_id, barcode, CAST(depth_sum AS DOUBLE) / genome_length AS mean_raw, mean_coverage,
       100.0 * at_threshold / genome_length AS breadth_raw, percent_over_threshold FROM rounded"""

_SUMMARY = """
aln_runs AS (SELECT DISTINCT run_id FROM alignments),
summary AS (
  SELECT COALESCE(c.run_id, s.run_id) AS run_id, COALESCE(c.barcode, s.barcode) AS barcode, c.sheet_ord,
         c.sample_id, c.reference, COALESCE(s.mean_coverage, 0) AS mean_coverage,
         COALESCE(s.percent_over_threshold, 0) AS percent_over_threshold
  FROM (SELECT * FROM clean WHERE run_id IN (SELECT run_id FROM aln_runs)) c
  FULL JOIN rounded s ON c.run_id = s.run_id AND c.barcode = s.barcode
)"""

_SUMMARY_PREFIX = _with(_RUNS, _SHEETS, _CONTIGS, _DEPTH, _SUMMARY)

SAMPLE_SUMMARY_SQL = _SUMMARY_PREFIX + "SELECT * FROM summary"

FAILING_SAMPLES_SQL = _SUMMARY_PREFIX + "SELECT * FROM summary WHERE percent_over_threshold < 90"

QC_SUMMARY_FROM_ALIGNMENTS_SQL = _SUMMARY_PREFIX + """
SELECT s.run_id, s.barcode, s.sheet_ord, s.sample_id, s.reference, CAST(r.threshold AS INTEGER) AS threshold,
       s.mean_coverage, s.percent_over_threshold, s.percent_over_threshold >= 90 AS passes
FROM summary s JOIN runs r USING (run_id)
"""

SORT_SUMMARY_SQL = _SUMMARY_PREFIX + """
SELECT row_number() OVER (ORDER BY run_id NULLS LAST, barcode NULLS LAST, sheet_ord NULLS LAST) AS row_ord,
       run_id, barcode, sheet_ord, sample_id, mean_coverage, percent_over_threshold
FROM summary
"""

RUN_OVERVIEW_SQL = _SUMMARY_PREFIX + """
SELECT run_id, count(*) AS rows, count(sheet_ord) AS sheet_rows, count(*) - count(sheet_ord) AS no_sheet,
       count(*) FILTER (WHERE (run_id, barcode) IN (SELECT (run_id, barcode) FROM alignments)) AS with_data,
       count(*) FILTER (WHERE percent_over_threshold >= 90) AS passing,
       count(*) FILTER (WHERE percent_over_threshold < 90) AS failing
FROM summary GROUP BY run_id
"""

SAMPLE_HISTORY_SQL = _SUMMARY_PREFIX + """,
per_run AS (
  SELECT s.sample_id, s.run_id, max(s.percent_over_threshold) AS pct, any_value(r.submitted_at) AS submitted_at
  FROM summary s LEFT JOIN seq_runs r USING (run_id) WHERE s.sample_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY submitted_at DESC NULLS LAST, run_id DESC) AS rk
  FROM per_run
)
SELECT sample_id, count(*) AS runs, max(pct) AS best_percent, max(pct) >= 90 AS passed_any,
       any_value(run_id) FILTER (WHERE rk = 1) AS latest_run, any_value(pct) FILTER (WHERE rk = 1) AS latest_percent
FROM ranked GROUP BY sample_id
"""

CONTIG_COVERAGE_SQL = _STATS_PREFIX + """
SELECT d.run_id, d.barcode, d.contig, count(*) AS length, CAST(sum(d.depth) AS BIGINT) AS depth_sum,
       count(*) FILTER (WHERE d.depth >= COALESCE(r.threshold, 30)) AS at_threshold,
       ((200 * sum(d.depth) + count(*)) // (2 * count(*))) / 100.0 AS mean_coverage,
       ((20000 * count(*) FILTER (WHERE d.depth >= COALESCE(r.threshold, 30)) + count(*)) // (2 * count(*))) / 100.0
         AS percent_over_threshold
FROM dense d LEFT JOIN runs r USING (run_id) GROUP BY d.run_id, d.barcode, d.contig
"""

DEPTH_HISTOGRAM_SQL = _STATS_PREFIX + """
SELECT d.run_id, d.barcode, least(d.depth, COALESCE(r.max_depth, 400)) AS depth, count(*) AS positions
FROM dense d LEFT JOIN runs r USING (run_id) GROUP BY ALL
"""

LOW_COVERAGE_INTERVALS_SQL = _STATS_PREFIX + """,
low AS (
  SELECT d.*, CASE WHEN lag(d.pos) OVER w = d.pos - 1 THEN 0 ELSE 1 END AS brk
  FROM dense d LEFT JOIN runs r USING (run_id)
  WHERE d.depth < COALESCE(r.threshold, 30)
  WINDOW w AS (PARTITION BY d.run_id, d.barcode, d.contig ORDER BY d.pos)
),
grp AS (SELECT *, sum(brk) OVER (PARTITION BY run_id, barcode, contig ORDER BY pos) AS g FROM low)
SELECT run_id, barcode, contig, min(pos) AS start, max(pos) AS stop, max(pos) - min(pos) + 1 AS length,
       max(depth) AS max_depth_in
FROM grp GROUP BY run_id, barcode, contig, g
"""

MAPPING_RATE_SQL = """
SELECT run_id, barcode,
       count(*) FILTER (WHERE (flag & 2304) = 0) AS "primary",
       count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 4) = 0) AS mapped,
       count(*) FILTER (WHERE (flag & 256) <> 0) AS secondary,
       count(*) FILTER (WHERE (flag & 2048) <> 0) AS supplementary,
       count(*) FILTER (WHERE (flag & 512) <> 0) AS qc_fail,
       count(*) FILTER (WHERE (flag & 1024) <> 0) AS duplicate,
       CASE WHEN count(*) FILTER (WHERE (flag & 2304) = 0) > 0 THEN
         ((20000 * count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 4) = 0) + count(*) FILTER (WHERE (flag & 2304) = 0))
          // (2 * count(*) FILTER (WHERE (flag & 2304) = 0))) / 100.0 END AS percent_mapped
FROM alignments GROUP BY run_id, barcode
"""

SCAN_FASTA_SQL = _with(_CONTIGS) + "SELECT fasta_path, contig, description, contig_ord, length FROM contigs"

GENOME_COMPOSITION_SQL = _with(_CONTIGS, """
counts AS (
  SELECT fasta_path, contig_ord, sum(length(bases)) AS length,
         sum(length(bases) - length(regexp_replace(bases, '[aA]', '', 'g'))) AS a,
         sum(length(bases) - length(regexp_replace(bases, '[cC]', '', 'g'))) AS c,
         sum(length(bases) - length(regexp_replace(bases, '[gG]', '', 'g'))) AS g,
         sum(length(bases) - length(regexp_replace(bases, '[tT]', '', 'g'))) AS t,
         sum(length(bases) - length(regexp_replace(bases, '[nN]', '', 'g'))) AS n,
         sum(length(bases) - length(regexp_replace(bases, '[a-z]', '', 'g'))) AS masked
  FROM seq_lines GROUP BY ALL
)""") + """
SELECT h.fasta_path, h.contig, CAST(COALESCE(length, 0) AS BIGINT) AS length, CAST(COALESCE(a, 0) AS BIGINT) AS a,
       CAST(COALESCE(c, 0) AS BIGINT) AS c, CAST(COALESCE(g, 0) AS BIGINT) AS g, CAST(COALESCE(t, 0) AS BIGINT) AS t,
       CAST(COALESCE(n, 0) AS BIGINT) AS n,
       CAST(COALESCE(length - a - c - g - t - n, 0) AS BIGINT) AS other, CAST(COALESCE(masked, 0) AS BIGINT) AS masked,
       CASE WHEN a + c + g + t > 0 THEN 100.0 * (c + g) / (a + c + g + t) END AS gc_percent
FROM headers h LEFT JOIN counts k USING (fasta_path, contig_ord)
"""

_LAYOUT = """
ranked AS (
  SELECT fasta_path, contig, contig_ord, length,
         CAST(dense_rank() OVER (PARTITION BY fasta_path ORDER BY contig COLLATE "C") AS INTEGER) AS contig_nr,
         CAST(COALESCE(sum(length) OVER (PARTITION BY fasta_path ORDER BY contig_ord
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset",
         CAST(sum(length) OVER (PARTITION BY fasta_path) AS BIGINT) AS genome_length
  FROM contigs
),
layout AS (
  SELECT *, CASE WHEN contig_nr % 9 = 5 THEN '10' ELSE CAST(contig_nr % 9 AS VARCHAR) END AS color_grp FROM ranked
)"""

CONTIG_RANK_SQL = _with(_CONTIGS, _LAYOUT) + "SELECT fasta_path, contig, contig_ord, contig_nr, color_grp FROM layout"

GENOME_INDEX_SQL = _with(_CONTIGS, _LAYOUT) + """
SELECT fasta_path, contig, contig_ord, length, "offset", genome_length FROM layout"""

CONTIG_GROUPS_SQL = _with(_CONTIGS, _LAYOUT) + "SELECT DISTINCT fasta_path, contig, color_grp FROM layout"

_TRACK_PREFIX = _with(_RUNS, _CONTIGS, _DEPTH, _LAYOUT)

CAP_DEPTH_SQL = _TRACK_PREFIX + """
SELECT d.run_id, d.barcode, d.contig, d.pos, least(d.depth, COALESCE(r.max_depth, 400)) AS depth
FROM dense d LEFT JOIN runs r USING (run_id)"""

DOWNSAMPLE_TRACK_SQL = _TRACK_PREFIX + "SELECT run_id, barcode, contig, pos, depth FROM dense WHERE pos % 10 = 0"

COVERAGE_TRACK_SQL = _TRACK_PREFIX + """,
track AS (
  SELECT d.run_id, d.barcode, d.contig, d.pos, l."offset" + d.pos AS idx,
         least(d.depth, COALESCE(r.max_depth, 400)) AS depth, l.contig_nr, l.color_grp
  FROM dense d JOIN samples s USING (run_id, barcode) JOIN layout l ON l.fasta_path = s.ref_id AND l.contig = d.contig
  LEFT JOIN runs r ON r.run_id = d.run_id
  WHERE d.pos % 10 = 0
)
SELECT * FROM track"""

LARGE_CONTIGS_SQL = _TRACK_PREFIX + """
SELECT run_id, barcode, contig, count(*) AS positions FROM dense GROUP BY ALL HAVING count(*) >= 1000"""

KEEP_LARGE_CONTIGS_SQL = COVERAGE_TRACK_SQL.replace("SELECT * FROM track", """
SELECT * FROM track WHERE (run_id, barcode, contig) IN
  (SELECT (run_id, barcode, contig) FROM dense GROUP BY ALL HAVING count(*) >= 1000)""")

TRACK_EXTENT_SQL = COVERAGE_TRACK_SQL.replace("SELECT * FROM track", """
SELECT run_id, barcode, min(idx) AS min_idx, max(idx) AS max_idx FROM track GROUP BY ALL""")

_REGIONS = """
region_lines AS (
  SELECT bed_file, line_no, string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '[ \\t]+') AS f
  FROM amplicon_beds
  WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> '' AND NOT starts_with(line, '#')
),
regions AS (
  SELECT bed_file, CAST(row_number() OVER (PARTITION BY bed_file ORDER BY line_no) AS INTEGER) AS region_ord,
         f[1] AS contig, TRY_CAST(f[2] AS BIGINT) AS start, TRY_CAST(f[3] AS BIGINT) AS stop
  FROM region_lines
),
run_regions AS (
  SELECT r.run_id, r.genome, g.region_ord, g.contig, g.start, g.stop
  FROM seq_runs r JOIN regions g ON g.bed_file = r.region_file
),
located AS (
  SELECT x.run_id, x.region_ord, x.contig, x.start, x.stop,
         CASE WHEN x.start BETWEEN 0 AND l.length THEN l."offset" + x.start END AS idx_start,
         CASE WHEN x.stop BETWEEN 1 AND l.length THEN l."offset" + x.stop END AS idx_stop,
         l.color_grp
  FROM run_regions x LEFT JOIN layout l ON l.fasta_path = x.genome AND l.contig = x.contig
)"""

SCAN_REGIONS_SQL = _with(_REGIONS.split("run_regions AS")[0].rstrip().rstrip(",")) + "SELECT * FROM regions"

_REGION_PREFIX = _with(_CONTIGS, _LAYOUT, _REGIONS)

REGION_GROUPS_SQL = _REGION_PREFIX + "SELECT run_id, region_ord, contig, start, stop, color_grp FROM located"

LOCATE_REGIONS_SQL = _REGION_PREFIX + """
SELECT run_id, region_ord, contig, start, stop, idx_start, idx_stop FROM located"""

REGION_LANES_SQL = _REGION_PREFIX + """
SELECT run_id, region_ord, contig,
       CAST(row_number() OVER (PARTITION BY run_id, contig ORDER BY region_ord) AS INTEGER) AS dodge,
       CAST(row_number() OVER (PARTITION BY run_id, contig ORDER BY region_ord) % 2 AS INTEGER) AS lane
FROM run_regions"""

REGION_LABELS_SQL = _REGION_PREFIX + """
SELECT run_id, region_ord, CAST(row_number() OVER (PARTITION BY run_id ORDER BY region_ord) AS INTEGER) AS region_label,
       (idx_start + idx_stop) / 2.0 AS mid
FROM located"""

REGION_TRACK_SQL = _REGION_PREFIX + """
SELECT run_id, region_ord, contig, start, stop, idx_start, idx_stop,
       CAST(row_number() OVER (PARTITION BY run_id, contig ORDER BY region_ord) AS INTEGER) AS dodge,
       CAST(row_number() OVER (PARTITION BY run_id, contig ORDER BY region_ord) % 2 AS INTEGER) AS lane,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY region_ord) AS INTEGER) AS region_label,
       (idx_start + idx_stop) / 2.0 AS mid, color_grp
FROM located"""

_AMPLICONS = """
amp AS (
  SELECT s.run_id, s.barcode, x.region_ord, x.contig, c.length,
         greatest(x.start + 1, 1) AS r_lo, least(x.stop, c.length) AS r_hi, COALESCE(r.threshold, 30) AS threshold
  FROM samples s
  JOIN seq_runs q ON q.run_id = s.run_id AND q.region_file IS NOT NULL
  JOIN run_regions x ON x.run_id = s.run_id
  JOIN contigs c ON c.fasta_path = s.ref_id AND c.contig = x.contig
  LEFT JOIN runs r ON r.run_id = s.run_id
),
amp_cov AS (
  SELECT a.run_id, a.barcode, a.region_ord, a.contig, CAST(greatest(a.r_hi - a.r_lo + 1, 0) AS BIGINT) AS positions,
         CAST(COALESCE(sum(d.depth), 0) AS BIGINT) AS depth_sum,
         count(d.pos) FILTER (WHERE d.depth >= a.threshold) AS at_threshold, any_value(a.threshold) AS threshold
  FROM amp a LEFT JOIN dense d ON d.run_id = a.run_id AND d.barcode = a.barcode AND d.contig = a.contig
                              AND d.pos BETWEEN a.r_lo AND a.r_hi
  GROUP BY a.run_id, a.barcode, a.region_ord, a.contig, a.r_lo, a.r_hi
)"""

AMPLICON_COVERAGE_SQL = _with(_RUNS, _CONTIGS, _DEPTH, _LAYOUT, _REGIONS, _AMPLICONS) + """
SELECT run_id, barcode, region_ord, contig, positions, depth_sum,
       CASE WHEN positions > 0 THEN ((200 * depth_sum + positions) // (2 * positions)) / 100.0 END AS mean_depth,
       CASE WHEN positions > 0 THEN ((20000 * at_threshold + positions) // (2 * positions)) / 100.0 END
         AS percent_over_threshold
FROM amp_cov"""

AMPLICON_DROPOUTS_SQL = _with(_RUNS, _CONTIGS, _DEPTH, _LAYOUT, _REGIONS, _AMPLICONS) + """,
low AS (SELECT * FROM amp_cov WHERE positions > 0 AND depth_sum < threshold * positions)
SELECT run_id, barcode, region_ord, contig, ((200 * depth_sum + positions) // (2 * positions)) / 100.0 AS mean_depth,
       count(*) OVER (PARTITION BY run_id, barcode) AS dropouts_in_sample
FROM low"""

SCAN_SAMPLE_SHEETS_COLUMNS_SQL = _with(_SHEETS) + "SELECT run_id, sheet_ord, barcode, sample_id, reference FROM scanned"

SHEET_COLUMNS_SQL = """
SELECT r.run_id, CAST(i AS INTEGER) AS col_ord, s.cells[i] AS raw_name,
       replace(regexp_replace(lower(s.cells[i]), '^\\s+|\\s+$', '', 'g'), ' ', '_') AS name
FROM seq_runs r JOIN sample_sheets s ON s.sheet_path = r.sample_sheet AND s.line_no = 0,
     generate_series(1, len(s.cells)) AS g(i)
"""

_MODES = """
modes AS (
  SELECT run_id, genome, genome IN (SELECT fasta_path FROM genome_lines) AS shared FROM seq_runs
)"""

MISSING_SHEET_COLUMNS_SQL = _with(_SHEETS, _MODES, """
present AS (
  SELECT r.run_id, COALESCE(h.names, []) AS present_columns FROM seq_runs r LEFT JOIN hdr_lines h USING (run_id)
),
req AS (
  SELECT run_id, unnest(CASE WHEN shared THEN ['barcode', 'sample_id'] ELSE ['barcode', 'sample_id', 'reference'] END)
         AS missing
  FROM modes
)""") + """
SELECT q.run_id, q.missing, p.present_columns FROM req q JOIN present p USING (run_id)
WHERE NOT list_contains(p.present_columns, q.missing)
"""

CLEAN_BARCODES_SQL = _with(_SHEETS) + """
SELECT run_id, sheet_ord, barcode AS raw_barcode,
       replace(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g'), ' ', '') AS barcode FROM scanned"""

CLEAN_SAMPLE_SHEET_COLUMNS_SQL = _with(_SHEETS) + "SELECT run_id, sheet_ord, barcode, sample_id, reference FROM clean"

INVALID_BARCODES_SQL = _with(_SHEETS) + """
SELECT run_id, sheet_ord, barcode, sample_id FROM clean
WHERE barcode IS NULL OR NOT regexp_full_match(barcode, '(NB|RB)(0[1-9]|[1-8][0-9]|9[0-6])')"""

DUPLICATE_BARCODES_SQL = _with(_SHEETS) + """
SELECT run_id, barcode, count(*) AS lines FROM clean WHERE barcode IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DETECT_KIT_SQL = _with(_SHEETS) + """,
firsts AS (SELECT run_id, arg_min(barcode, sheet_ord) AS first_barcode FROM clean GROUP BY run_id)
SELECT run_id, first_barcode,
       CASE WHEN contains(first_barcode, 'RB') THEN 'RB' WHEN contains(first_barcode, 'NB') THEN 'NB' END AS kit
FROM firsts"""

RESOLVE_REFERENCE_SQL = _with(_SHEETS, _MODES) + """,
resolved AS (
  SELECT c.run_id, c.sheet_ord, c.barcode,
         CASE WHEN m.shared THEN m.genome ELSE m.genome || '/' || c.reference END AS ref_id
  FROM clean c JOIN modes m USING (run_id)
)
SELECT *, COALESCE(ref_id IN (SELECT fasta_path FROM genome_lines), false) AS genome_found FROM resolved"""

SHEET_VIOLATIONS_SQL = _with(_SHEETS, _MODES, """
present AS (
  SELECT r.run_id, COALESCE(h.names, []) AS present_columns FROM seq_runs r LEFT JOIN hdr_lines h USING (run_id)
),
req AS (
  SELECT run_id, unnest(CASE WHEN shared THEN ['barcode', 'sample_id'] ELSE ['barcode', 'sample_id', 'reference'] END)
         AS missing
  FROM modes
)""") + """
SELECT q.run_id, 'missing_column' AS kind, q.missing AS detail, CAST(NULL AS INTEGER) AS sheet_ord
FROM req q JOIN present p USING (run_id) WHERE NOT list_contains(p.present_columns, q.missing)
UNION ALL
SELECT run_id, 'invalid_barcode', barcode, sheet_ord FROM clean
WHERE barcode IS NULL OR NOT regexp_full_match(barcode, '(NB|RB)(0[1-9]|[1-8][0-9]|9[0-6])')
UNION ALL
SELECT run_id, 'duplicate_barcode', barcode, NULL FROM clean WHERE barcode IS NOT NULL GROUP BY run_id, barcode
HAVING count(*) > 1
"""

_CATALOG = """
catalog AS (
  SELECT r.run_id, f.path, f.modified, f.length,
         CASE WHEN contains(f.path, '/fastq_pass/') THEN split_part(f.path, '/fastq_pass/', 1) END AS base_dir,
         CASE WHEN contains(f.path, '/fastq_pass/') AND contains(regexp_extract(f.path, '/fastq_pass/(.*)$', 1), '/')
              THEN split_part(regexp_extract(f.path, '/fastq_pass/(.*)$', 1), '/', 1) END AS folder
  FROM run_files f JOIN seq_runs r ON starts_with(f.path, regexp_replace(r.run_root, '/+$', '') || '/')
)"""

SCAN_RUN_FILES_SQL = _with(_CATALOG) + "SELECT run_id, path, base_dir, folder, length, modified FROM catalog"

PATH_FIELDS_SQL = """
WITH p AS (SELECT path, regexp_replace(path, '/+$', '') AS q FROM run_files),
s AS (SELECT path, regexp_extract(q, '^(.*)/[^/]*$', 1) AS parent, regexp_extract(q, '([^/]*)$', 1) AS name FROM p)
SELECT path, parent, name,
       CASE WHEN contains(name, '.') THEN regexp_extract(name, '([^.]*)$', 1) END AS extension,
       split_part(name, '.', 1) AS label, regexp_extract(parent, '([^/]*)$', 1) AS parent_name
FROM s
"""

CHECK_RUN_LAYOUT_SQL = _with(_CATALOG, """
folders AS (
  SELECT DISTINCT run_id, a AS folder
  FROM (SELECT run_id, unnest(regexp_extract_all(path, '^(.*?/fastq_pass)/', 1)) AS a FROM catalog
        UNION ALL
        SELECT run_id, regexp_extract(path, '^(.*/fastq_pass)/', 1) FROM catalog)
  WHERE a <> ''
),
counts AS (SELECT r.run_id, count(f.folder) AS folders FROM seq_runs r LEFT JOIN folders f USING (run_id) GROUP BY r.run_id)
""") + """
SELECT run_id, folders, CASE WHEN folders = 0 THEN 'waiting' ELSE 'ambiguous' END AS status FROM counts WHERE folders <> 1
"""

_DERIVED = _SHEETS + """,
kits AS (
  SELECT run_id, CASE WHEN contains(b, 'RB') THEN 'RB' WHEN contains(b, 'NB') THEN 'NB' END AS kit
  FROM (SELECT run_id, arg_min(barcode, sheet_ord) AS b FROM clean GROUP BY run_id)
),""" + _CATALOG + """,
derived AS (
  SELECT c.run_id, c.path, regexp_extract(c.path, '^(.*/fastq_pass/(barcode[0-9]{2}))/([^/]+)$', 1) AS barcode_path,
         regexp_extract(c.path, '^(.*/fastq_pass/(barcode[0-9]{2}))/([^/]+)$', 2) AS barcode_basename,
         k.kit || right(regexp_extract(c.path, '^(.*/fastq_pass/(barcode[0-9]{2}))/([^/]+)$', 2), 2) AS barcode,
         c.modified
  FROM catalog c LEFT JOIN kits k USING (run_id)
  WHERE regexp_matches(c.path, '^(.*/fastq_pass/(barcode[0-9]{2}))/([^/]+)$')
    AND regexp_matches(c.path, '\\.(fastq|fq)(\\.gz)?$')
),
workflow AS (
  SELECT DISTINCT d.run_id, d.barcode_path, d.barcode_basename, d.barcode, c.sheet_ord, c.sample_id, c.reference
  FROM derived d JOIN clean c ON c.run_id = d.run_id AND c.barcode = d.barcode
)"""

DERIVE_BARCODES_SQL = _with(_DERIVED) + "SELECT * FROM derived"

WORKFLOW_TABLE_SQL = _with(_DERIVED) + "SELECT * FROM workflow"

UNPROCESSED_FILES_SQL = _with(_DERIVED) + """
SELECT d.run_id, d.barcode, d.path, d.modified FROM derived d
WHERE d.run_id IN (SELECT run_id FROM processed_files)
  AND (d.run_id, d.barcode_path) IN (SELECT (run_id, barcode_path) FROM workflow)
  AND (d.run_id, d.path) NOT IN (SELECT (run_id, path) FROM processed_files)
"""

PROCESSED_FILE_COUNT_SQL = """
SELECT run_id, count(*) AS lines, count(DISTINCT path) AS files, count(*) - count(DISTINCT path) AS repeated
FROM processed_files GROUP BY run_id
"""

PROCESSED_FILES_MISSING_SQL = """
SELECT run_id, path, CAST(min(line_no) AS INTEGER) AS first_line FROM processed_files
WHERE path NOT IN (SELECT path FROM run_files) GROUP BY run_id, path
"""

_STATUS = """,
bases AS (SELECT DISTINCT run_id, base_dir FROM catalog WHERE base_dir IS NOT NULL),
markers AS (
  SELECT c.run_id, c.modified FROM catalog c JOIN bases b
    ON b.run_id = c.run_id AND regexp_extract(c.path, '^(.*)/[^/]*$', 1) = b.base_dir
  WHERE regexp_matches(regexp_extract(c.path, '([^/]*)$', 1), '^sequencing_summary.*\\.txt$')
),
ended AS (SELECT run_id, min(modified) AS ended_at FROM markers GROUP BY run_id),
status AS (
  SELECT r.run_id, e.ended_at IS NOT NULL AS finished, e.ended_at,
         (SELECT count(*) FROM catalog c WHERE c.run_id = r.run_id AND c.base_dir IS NOT NULL
            AND regexp_matches(regexp_extract(c.path, '([^/]*)$', 1), '\\.(fastq|fq)(\\.gz)?$')) AS read_files,
         (SELECT count(*) FROM catalog c WHERE c.run_id = r.run_id AND c.base_dir IS NOT NULL
            AND regexp_matches(regexp_extract(c.path, '([^/]*)$', 1), '\\.(fastq|fq)(\\.gz)?$')
            AND c.modified > e.ended_at) AS late_files
  FROM seq_runs r LEFT JOIN ended e USING (run_id)
)"""

RUN_COMPLETION_STATUS_SQL = "WITH " + _CATALOG + _STATUS + "\nSELECT * FROM status"

LATE_FILES_SQL = "WITH " + _DERIVED + _STATUS + """
SELECT d.run_id, d.path, d.modified,
       CAST(floor(epoch_us(d.modified) - epoch_us(s.ended_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM derived d JOIN status s USING (run_id) WHERE s.finished AND d.modified > s.ended_at
"""

_EXTRAS = """
extras_lines AS (
  SELECT d.run_id, CAST(d.line_no AS INTEGER) AS sheet_ord,
         CASE WHEN h.names IS NOT NULL THEN map_from_entries(list_transform(list_filter(
           list_transform(generate_series(1, len(h.names)), lambda i: struct_pack(k := h.names[i], v := d.cells[i], i := i)),
           lambda e: e.k IS NOT NULL AND e.k NOT IN ('barcode', 'sample_id', 'reference')
                     AND list_position(h.names, e.k) = e.i),
           lambda e: struct_pack(key := e.k, value := e.v))) END AS extras
  FROM data_lines d LEFT JOIN hdr_lines h USING (run_id)
)"""

SCAN_SAMPLE_SHEETS_SQL = _with(_SHEETS, _EXTRAS) + """
SELECT s.run_id, s.sheet_ord, s.barcode, s.sample_id, s.reference, e.extras
FROM scanned s JOIN extras_lines e USING (run_id, sheet_ord)"""

CLEAN_SAMPLE_SHEET_SQL = _with(_SHEETS, _EXTRAS) + """
SELECT c.run_id, c.sheet_ord, c.barcode, c.sample_id, c.reference, e.extras
FROM clean c JOIN extras_lines e USING (run_id, sheet_ord)"""

SNAPSHOT_SAMPLE_SHEET_SQL = CLEAN_SAMPLE_SHEET_COLUMNS_SQL

_DEPTH_FILES = """
scanned_depth AS (
  SELECT r.run_id, regexp_replace(regexp_extract(d.path, '([^/]*)$', 1), '\\.depth$', '') AS barcode,
         d.contig, d.pos, d.depth, d.path
  FROM depth_files d JOIN seq_runs r ON starts_with(d.path, regexp_replace(r.run_root, '/+$', '') || '/')
  WHERE ends_with(d.path, '.depth')
),
file_stats AS (
  SELECT d.run_id, d.barcode, d.path, count(*) AS positions, CAST(sum(d.depth) AS BIGINT) AS depth_sum,
         count(*) FILTER (WHERE d.depth >= COALESCE(q.threshold, 30)) AS at_threshold
  FROM scanned_depth d LEFT JOIN seq_runs q USING (run_id) GROUP BY d.run_id, d.barcode, d.path
),
sample_file_stats AS (
  SELECT d.run_id, d.barcode, count(*) AS positions, CAST(sum(d.depth) AS BIGINT) AS depth_sum,
         count(*) FILTER (WHERE d.depth >= COALESCE(q.threshold, 30)) AS at_threshold
  FROM scanned_depth d LEFT JOIN seq_runs q USING (run_id) GROUP BY d.run_id, d.barcode
)"""

SCAN_DEPTH_SQL = _with(_DEPTH_FILES) + "SELECT run_id, barcode, contig, pos, depth FROM scanned_depth"

DEPTH_FILE_MEAN_BREADTH_SQL = _with(_DEPTH_FILES) + """
SELECT run_id, barcode, positions, depth_sum, at_threshold,
       ((200 * depth_sum + positions) // (2 * positions)) / 100.0 AS mean_coverage,
       ((20000 * at_threshold + positions) // (2 * positions)) / 100.0 AS percent_over_threshold
FROM sample_file_stats"""

STACK_SAMPLE_STATS_SQL = _with(_RUNS, _CONTIGS, _DEPTH, _DEPTH_FILES) + """
SELECT 'alignments' AS source, run_id, barcode, mean_coverage, percent_over_threshold FROM rounded
UNION ALL
SELECT 'depth_files', run_id, barcode, ((200 * depth_sum + positions) // (2 * positions)) / 100.0,
       ((20000 * at_threshold + positions) // (2 * positions)) / 100.0 FROM sample_file_stats"""

QC_REPORT_FROM_DEPTH_FILES_SQL = _with(_SHEETS, _DEPTH_FILES) + """,
file_rounded AS (
  SELECT run_id, barcode, ((200 * depth_sum + positions) // (2 * positions)) / 100.0 AS mean_coverage,
         ((20000 * at_threshold + positions) // (2 * positions)) / 100.0 AS percent_over_threshold
  FROM file_stats
),
joined AS (
  SELECT COALESCE(c.run_id, f.run_id) AS run_id, COALESCE(c.barcode, f.barcode) AS barcode, c.sheet_ord,
         c.sample_id, c.reference, COALESCE(f.mean_coverage, 0) AS mean_coverage,
         COALESCE(f.percent_over_threshold, 0) AS percent_over_threshold
  FROM (SELECT * FROM clean WHERE run_id IN (SELECT run_id FROM scanned_depth)) c
  FULL JOIN file_rounded f ON c.run_id = f.run_id AND c.barcode = f.barcode
)
SELECT *, percent_over_threshold >= 90 AS passes FROM joined"""

SCAN_FASTQ_SQL = """
WITH t AS (
  SELECT path, record_no, header, seq, qual, NULLIF(regexp_extract(header, '^\\S*\\s+(.*)$', 1), '') AS description
  FROM reads
)
SELECT path, record_no, regexp_extract(header, '^@?(\\S*)', 1) AS read_id, description, seq, qual,
       CAST(length(seq) AS INTEGER) AS read_length,
       starts_with(header, '@') AND length(seq) = length(qual) AS valid,
       TRY_CAST(NULLIF(regexp_extract(description, '(?:^|\\s)start_time=(\\S+)', 1), '') AS TIMESTAMPTZ) AS start_time
FROM t"""

_MATCHED_READS = """,
matched AS (
  SELECT d.run_id, d.barcode, r.path, r.record_no, CAST(length(r.seq) AS INTEGER) AS read_length,
         starts_with(r.header, '@') AND length(r.seq) = length(r.qual) AS valid,
         regexp_extract(r.header, '^@?(\\S*)', 1) AS read_id, r.seq, r.qual
  FROM reads r JOIN derived d ON d.path = r.path
  WHERE (d.run_id, d.barcode_path) IN (SELECT (run_id, barcode_path) FROM workflow)
)"""

SAMPLE_YIELD_SQL = "WITH " + _DERIVED + _MATCHED_READS + """,
cum AS (
  SELECT *, sum(read_length) OVER (PARTITION BY run_id, barcode ORDER BY read_length DESC
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_bases,
         sum(read_length) OVER (PARTITION BY run_id, barcode) AS total
  FROM matched
)
SELECT run_id, barcode, count(*) AS reads, count(*) FILTER (WHERE valid) AS valid_reads,
       CAST(sum(read_length) AS BIGINT) AS bases, max(read_length) AS longest,
       CAST(COALESCE(max(read_length) FILTER (WHERE 2 * cum_bases >= total AND total > 0), 0) AS INTEGER) AS n50
FROM cum GROUP BY run_id, barcode"""

READ_LENGTH_QUANTILES_SQL = "WITH " + _DERIVED + _MATCHED_READS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, barcode ORDER BY read_length) AS rk,
         count(*) OVER (PARTITION BY run_id, barcode) AS n
  FROM matched
)
SELECT run_id, barcode, count(*) AS reads,
       any_value(read_length) FILTER (WHERE rk = greatest(1, ceil(0.25 * n))) AS p25,
       any_value(read_length) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
       any_value(read_length) FILTER (WHERE rk = greatest(1, ceil(0.75 * n))) AS p75
FROM ranked GROUP BY run_id, barcode"""

STREAM_READS_SQL = "WITH " + _DERIVED + _MATCHED_READS + """
SELECT run_id, barcode, path, record_no, read_id, seq, qual FROM matched"""

DUPLICATE_INPUT_FILES_SQL = """
WITH files AS (
  SELECT path, count(*) AS records, list(struct_pack(n := record_no, h := header, s := seq, q := qual) ORDER BY record_no) AS body
  FROM reads GROUP BY path
),
grouped AS (SELECT *, min(path) OVER (PARTITION BY records, body) AS original FROM files)
SELECT path, original, records FROM grouped WHERE path <> original"""

APPROX_DEPTH_QUANTILES_SQL = _STATS_PREFIX + """,
ranked AS (
  SELECT run_id, barcode, depth, row_number() OVER (PARTITION BY run_id, barcode ORDER BY depth) AS rk,
         count(*) OVER (PARTITION BY run_id, barcode) AS n
  FROM dense
)
SELECT run_id, barcode, count(*) AS positions,
       any_value(depth) FILTER (WHERE rk = greatest(1, ceil(0.1 * n))) AS p10,
       any_value(depth) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
       any_value(depth) FILTER (WHERE rk = greatest(1, ceil(0.9 * n))) AS p90
FROM ranked GROUP BY run_id, barcode"""

ALIGNMENT_STORE_BUILD_SQL = _with(_CONTIGS) + """,
placed AS (
  SELECT a.*, CASE WHEN a.contig <> '*' THEN c.contig_ord END AS contig_ord
  FROM alignments a LEFT JOIN contigs c ON c.fasta_path = a.ref_id AND c.contig = a.contig
)
SELECT run_id, barcode, ref_id, source_file, read_id, flag, contig, pos, mapq, cigar, contig_ord,
       row_number() OVER (PARTITION BY run_id, barcode
                          ORDER BY contig_ord NULLS LAST, pos, read_id, flag, cigar, source_file) AS sort_ord
FROM placed"""

MERGE_ALIGNMENTS_SQL = """
WITH a AS (
  SELECT x.*, (x.run_id, x.source_file) IN (SELECT (run_id, path) FROM processed_files) AS stored
  FROM alignments x WHERE x.run_id IN (SELECT run_id FROM processed_files)
)
SELECT run_id, barcode, count(*) FILTER (WHERE stored) AS stored_rows, count(*) FILTER (WHERE NOT stored) AS new_rows,
       count(*) AS total_rows
FROM a GROUP BY run_id, barcode"""

DEPTH_STORE_BUILD_SQL = _STATS_PREFIX + "SELECT run_id, barcode, contig, contig_ord, pos, depth FROM dense"

RESUME_AFTER_STOP_SQL = QC_SUMMARY_FROM_ALIGNMENTS_SQL.rstrip() + """
WHERE s.run_id IN (SELECT run_id FROM processed_files)"""

LIVE_ALIGNMENT_MONITOR_SQL = QC_SUMMARY_FROM_ALIGNMENTS_SQL

STREAM_DEPTH_SQL = BASE_DEPTH_SQL

_PROGRESS = """,
file_order AS (
  SELECT f.run_id, f.barcode, f.source_file, rf.modified AS arrived_at,
         row_number() OVER (PARTITION BY f.run_id, f.barcode ORDER BY rf.modified NULLS LAST, f.source_file) AS files_so_far
  FROM (SELECT DISTINCT run_id, barcode, source_file FROM alignments) f
  LEFT JOIN run_files rf ON rf.path = f.source_file
),
genome AS (
  SELECT s.run_id, s.barcode, sum(c.length) AS genome_length FROM samples s JOIN contigs c ON c.fasta_path = s.ref_id
  GROUP BY ALL
),
file_base AS (
  SELECT v.run_id, v.barcode, o.files_so_far AS rk, v.contig, p AS pos, count(*) AS d
  FROM covers v JOIN file_order o USING (run_id, barcode, source_file)
  JOIN samples s USING (run_id, barcode) JOIN contigs c ON c.fasta_path = s.ref_id AND c.contig = v.contig,
  generate_series(v.lo, v.hi - 1) AS g(p)
  WHERE p <= c.length
  GROUP BY ALL
),
per_file_sum AS (SELECT run_id, barcode, rk, sum(d) AS added FROM file_base GROUP BY ALL),
crossing AS (
  SELECT run_id, barcode, contig, pos, min(rk) AS rk FROM (
    SELECT f.*, sum(d) OVER (PARTITION BY run_id, barcode, contig, pos ORDER BY rk) AS cum,
           COALESCE(r.threshold, 30) AS threshold
    FROM file_base f LEFT JOIN runs r USING (run_id)
  ) WHERE cum >= threshold GROUP BY ALL
),
progress AS (
  SELECT o.run_id, o.barcode, o.source_file, o.arrived_at, o.files_so_far, g.genome_length,
         COALESCE((SELECT sum(added) FROM per_file_sum p WHERE p.run_id = o.run_id AND p.barcode = o.barcode
                   AND p.rk <= o.files_so_far), 0) AS depth_sum,
         CASE WHEN COALESCE(r.threshold, 30) <= 0 THEN g.genome_length ELSE
           (SELECT count(*) FROM crossing x WHERE x.run_id = o.run_id AND x.barcode = o.barcode
            AND x.rk <= o.files_so_far) END AS at_threshold
  FROM file_order o LEFT JOIN genome g USING (run_id, barcode) LEFT JOIN runs r ON r.run_id = o.run_id
),
progress_rounded AS (
  SELECT run_id, barcode, source_file, arrived_at, files_so_far,
         CASE WHEN genome_length > 0 THEN ((200 * depth_sum + genome_length) // (2 * genome_length)) / 100.0 END
           AS mean_coverage,
         CASE WHEN genome_length > 0 THEN ((20000 * at_threshold + genome_length) // (2 * genome_length)) / 100.0 END
           AS percent_over_threshold
  FROM progress
)"""

COVERAGE_PROGRESS_SQL = _STATS_PREFIX.rstrip() + _PROGRESS + "\nSELECT * FROM progress_rounded"

TIME_TO_QC_PASS_SQL = _STATS_PREFIX.rstrip() + _PROGRESS + """,
firsts AS (
  SELECT run_id, barcode, min(files_so_far) FILTER (WHERE percent_over_threshold >= 90) AS files_needed
  FROM progress_rounded GROUP BY run_id, barcode
)
SELECT f.run_id, f.barcode, p.arrived_at AS passed_at, f.files_needed,
       (epoch_us(p.arrived_at) - epoch_us(q.submitted_at)) / 3600000000.0 AS hours_from_start
FROM firsts f LEFT JOIN progress_rounded p ON p.run_id = f.run_id AND p.barcode = f.barcode
  AND p.files_so_far = f.files_needed
LEFT JOIN seq_runs q ON q.run_id = f.run_id"""

PUBLISH_REPORT_SQL = _with(_RUNS, _SHEETS, _CONTIGS, _DEPTH, _SUMMARY, _LAYOUT, _REGIONS) + """,
qc AS (SELECT s.* FROM summary s JOIN runs r USING (run_id)),
track AS (
  SELECT d.run_id, count(*) AS n FROM dense d WHERE d.pos % 10 = 0 GROUP BY d.run_id
),
regs AS (SELECT run_id, count(*) AS n FROM run_regions GROUP BY run_id),
tables AS (
  SELECT run_id, 'all_samples' AS table_name, count(*) AS rows FROM qc GROUP BY run_id
  UNION ALL SELECT run_id, 'failing_samples', count(*) FILTER (WHERE percent_over_threshold < 90) FROM qc GROUP BY run_id
  UNION ALL SELECT q.run_id, 'coverage_track', COALESCE(any_value(t.n), 0) FROM qc q LEFT JOIN track t USING (run_id)
    GROUP BY q.run_id
  UNION ALL SELECT q.run_id, 'region_track', COALESCE(any_value(g.n), 0) FROM qc q LEFT JOIN regs g USING (run_id)
    GROUP BY q.run_id
)
SELECT t.run_id, t.table_name, t.rows, CAST(r.threshold AS INTEGER) AS threshold FROM tables t JOIN runs r USING (run_id)"""

RUN_SETUP_SQL = "WITH " + _DERIVED + "," + _MODES + """,
present AS (
  SELECT r.run_id, COALESCE(h.names, []) AS present_columns FROM seq_runs r LEFT JOIN hdr_lines h USING (run_id)
),
req AS (
  SELECT run_id, unnest(CASE WHEN shared THEN ['barcode', 'sample_id'] ELSE ['barcode', 'sample_id', 'reference'] END)
         AS missing
  FROM modes
),
bad_sheet AS (
  SELECT q.run_id FROM req q JOIN present p USING (run_id) WHERE NOT list_contains(p.present_columns, q.missing)
  UNION SELECT run_id FROM clean
        WHERE barcode IS NULL OR NOT regexp_full_match(barcode, '(NB|RB)(0[1-9]|[1-8][0-9]|9[0-6])')
  UNION SELECT run_id FROM clean WHERE barcode IS NOT NULL GROUP BY run_id, barcode HAVING count(*) > 1
),
folders AS (
  SELECT DISTINCT run_id, a AS folder
  FROM (SELECT run_id, unnest(regexp_extract_all(path, '^(.*?/fastq_pass)/', 1)) AS a FROM catalog
        UNION ALL
        SELECT run_id, regexp_extract(path, '^(.*/fastq_pass)/', 1) FROM catalog)
  WHERE a <> ''
),
one_folder AS (SELECT run_id FROM folders GROUP BY run_id HAVING count(*) = 1)
SELECT * FROM workflow
WHERE run_id NOT IN (SELECT run_id FROM bad_sheet) AND run_id IN (SELECT run_id FROM one_folder)
"""

DEPTH_UNIFORMITY_SQL = _STATS_PREFIX + """,
ranked AS (
  SELECT d.run_id, d.barcode, d.depth, row_number() OVER (PARTITION BY d.run_id, d.barcode ORDER BY d.depth) AS rk,
         count(*) OVER (PARTITION BY d.run_id, d.barcode) AS n,
         sum(d.depth) OVER (PARTITION BY d.run_id, d.barcode) AS s
  FROM dense d
),
agg AS (
  SELECT run_id, barcode, any_value(n) AS n, any_value(s) AS s,
         any_value(depth) FILTER (WHERE rk = greatest(1, ceil(0.2 * n))) AS p20,
         count(*) FILTER (WHERE 5 * abs(depth * n - s) <= s) AS within,
         count(*) FILTER (WHERE depth = 0) AS zero_positions
  FROM ranked GROUP BY run_id, barcode
)
SELECT run_id, barcode, n AS genome_length, ((200 * s + n) // (2 * n)) / 100.0 AS mean_coverage,
       CAST(p20 AS BIGINT) AS p20_depth,
       CASE WHEN p20 > 0 THEN ((200 * s + n * p20) // (2 * n * p20)) / 100.0 END AS fold_80_penalty,
       ((20000 * within + n) // (2 * n)) / 100.0 AS percent_within_20pct_of_mean, zero_positions
FROM agg"""

REGION_DROPOUT_COUNTS_SQL = _with(_RUNS, _CONTIGS, _DEPTH, _LAYOUT, _REGIONS, _AMPLICONS) + """
SELECT run_id, region_ord, contig, count(*) AS samples,
       count(*) FILTER (WHERE depth_sum < threshold * positions) AS dropouts,
       ((20000 * count(*) FILTER (WHERE depth_sum < threshold * positions) + count(*)) // (2 * count(*))) / 100.0
         AS percent_dropped
FROM amp_cov WHERE positions > 0 GROUP BY run_id, region_ord, contig"""

REGION_DROPOUT_HISTORY_SQL = _with(_RUNS, _CONTIGS, _DEPTH, _LAYOUT, _REGIONS, _AMPLICONS) + """,
per_run AS (
  SELECT q.region_file AS bed_file, a.region_ord, a.run_id, q.submitted_at, count(*) AS samples,
         count(*) FILTER (WHERE a.depth_sum < a.threshold * a.positions) AS dropouts
  FROM amp_cov a JOIN seq_runs q USING (run_id) WHERE a.positions > 0 GROUP BY ALL
)
SELECT p.bed_file, p.region_ord, p.run_id, x.contig, x.start, x.stop, p.submitted_at,
       1 + count(e.run_id) AS run_no, p.samples, p.dropouts, 100.0::DOUBLE * p.dropouts / p.samples AS dropout_percent,
       100.0::DOUBLE * sum(e.dropouts) / sum(e.samples) AS earlier_percent,
       p.dropouts * sum(e.samples) > sum(e.dropouts) * p.samples AS worse
FROM per_run p JOIN regions x ON x.bed_file = p.bed_file AND x.region_ord = p.region_ord
LEFT JOIN per_run e ON e.bed_file = p.bed_file AND e.region_ord = p.region_ord
                   AND (e.submitted_at, e.run_id) < (p.submitted_at, p.run_id)
GROUP BY p.bed_file, p.region_ord, p.run_id, x.contig, x.start, x.stop, p.submitted_at, p.samples, p.dropouts"""

POOLED_SAMPLE_COVERAGE_SQL = _with(_RUNS, _SHEETS, _CONTIGS, _DEPTH) + """,
libraries AS (
  SELECT DISTINCT c.sample_id, s.ref_id, d.run_id, d.barcode, COALESCE(r.threshold, 30) AS own
  FROM (SELECT DISTINCT run_id, barcode FROM dense) d JOIN samples s USING (run_id, barcode)
  JOIN clean c USING (run_id, barcode) LEFT JOIN runs r USING (run_id)
),
pools AS (SELECT sample_id, ref_id, count(*) AS libraries, max(own) AS threshold FROM libraries GROUP BY ALL),
joint AS (
  SELECT l.sample_id, l.ref_id, d.contig, d.pos, sum(d.depth) AS depth
  FROM libraries l JOIN dense d USING (run_id, barcode) GROUP BY ALL
),
alone AS (
  SELECT l.sample_id, l.ref_id, l.run_id, l.barcode, count(*) FILTER (WHERE d.depth >= p.threshold) AS n
  FROM libraries l JOIN pools p USING (sample_id, ref_id) JOIN dense d USING (run_id, barcode) GROUP BY ALL
),
sums AS (
  SELECT sample_id, ref_id, p.libraries, p.threshold, count(*) AS n, sum(depth) AS s,
         count(*) FILTER (WHERE depth >= p.threshold) AS k
  FROM joint JOIN pools p USING (sample_id, ref_id) GROUP BY ALL
)
SELECT sample_id, ref_id, libraries, threshold, ((200 * s + n) // (2 * n)) / 100.0 AS mean_coverage,
       ((20000 * k + n) // (2 * n)) / 100.0 AS percent_over_threshold, (20000 * k + n) // (2 * n) >= 9000 AS passes,
       ((20000 * (SELECT max(a.n) FROM alone a WHERE a.sample_id = sums.sample_id AND a.ref_id = sums.ref_id) + n)
         // (2 * n)) / 100.0 AS best_single
FROM sums"""

SEQUENCING_FORECAST_SQL = _SUMMARY_PREFIX.rstrip() + """,
levels AS (SELECT DISTINCT run_id, barcode, depth FROM dense WHERE depth > 0),
reached AS (
  SELECT l.run_id, l.barcode, l.depth, s.threshold, s.genome_length,
         (SELECT count(*) FROM dense d WHERE d.run_id = l.run_id AND d.barcode = l.barcode AND d.depth >= l.depth) AS n
  FROM levels l JOIN stats s USING (run_id, barcode)
),
factors AS (
  SELECT run_id, barcode, min(threshold / CAST(depth AS DOUBLE)) AS factor FROM reached
  WHERE (200 * 100 * n + genome_length) // (2 * genome_length) >= 9000 GROUP BY ALL
),
hours AS (
  SELECT a.run_id, a.barcode, (epoch_us(max(f.modified)) - epoch_us(any_value(r.submitted_at))) / 3600000000.0 AS hours_so_far
  FROM alignments a JOIN run_files f ON f.path = a.source_file JOIN seq_runs r ON r.run_id = a.run_id GROUP BY ALL
)
SELECT s.run_id, s.barcode, s.sheet_ord, s.sample_id, s.percent_over_threshold, f.factor IS NOT NULL AS reachable, f.factor,
       h.hours_so_far, h.hours_so_far * (f.factor - 1) AS hours_more
FROM summary s LEFT JOIN factors f ON f.run_id = s.run_id AND f.barcode = s.barcode
LEFT JOIN hours h ON h.run_id = s.run_id AND h.barcode = s.barcode
WHERE s.percent_over_threshold < 90"""

REPAIR_ALIGNMENT_STORE_SQL = """
WITH repaired AS (
  SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM alignments GROUP BY ALL
),
earlier AS (""" + _STATS_PREFIX + """SELECT * FROM rounded),
later AS (""" + _STATS_PREFIX.replace("FROM alignments", "FROM repaired") + """SELECT * FROM rounded),
sizes AS (SELECT run_id, barcode, count(*) AS n FROM alignments GROUP BY ALL),
left_over AS (SELECT run_id, barcode, count(*) AS n FROM repaired GROUP BY ALL)
SELECT s.run_id, s.barcode, s.n AS records, s.n - o.n AS removed, e.mean_coverage AS mean_before, l.mean_coverage AS mean_after,
       e.percent_over_threshold AS percent_before, l.percent_over_threshold AS percent_after,
       COALESCE(e.percent_over_threshold >= 90 AND l.percent_over_threshold < 90, FALSE) AS lost_pass
FROM sizes s JOIN left_over o USING (run_id, barcode)
LEFT JOIN earlier e USING (run_id, barcode) LEFT JOIN later l USING (run_id, barcode)"""

READ_FATES_SQL = "WITH " + _DERIVED + """,
copied AS (""" + DUPLICATE_INPUT_FILES_SQL + """),
sam AS (
  SELECT source_file, split_part(line, chr(9), 1) AS read_id, CAST(split_part(line, chr(9), 2) AS INTEGER) AS flag,
         split_part(line, chr(9), 3) AS contig
  FROM sam_lines WHERE NOT starts_with(line, '@')
),
outcome AS (
  SELECT source_file, read_id, bool_or(flag & 4 = 0) AS mapped, bool_or(flag & 1796 = 0 AND contig <> '*') AS counted
  FROM sam GROUP BY ALL
),
fated AS (
  SELECT s.run_id, length(r.seq) AS n,
         CASE WHEN d.barcode IS NULL THEN 'unassigned'
              WHEN (d.run_id, d.barcode_path) NOT IN (SELECT (run_id, barcode_path) FROM workflow) THEN 'no_sample'
              WHEN r.path NOT IN (SELECT source_file FROM sam_lines) THEN 'not_aligned'
              WHEN NOT COALESCE(o.mapped, FALSE) THEN 'unmapped'
              WHEN NOT o.counted THEN 'not_counted'
              WHEN r.path IN (SELECT path FROM copied) THEN 'counted_again'
              ELSE 'counted' END AS fate
  FROM reads r JOIN seq_runs s ON starts_with(r.path, regexp_replace(s.run_root, '/+$', '') || '/')
  LEFT JOIN derived d ON d.run_id = s.run_id AND d.path = r.path
  LEFT JOIN outcome o ON o.source_file = r.path AND o.read_id = regexp_extract(r.header, '^@?(\\S*)', 1)
)
SELECT run_id, fate, count(*) AS reads, CAST(COALESCE(sum(n), 0) AS BIGINT) AS bases,
       100.0 * COALESCE(sum(n), 0) / NULLIF(sum(sum(n)) OVER (PARTITION BY run_id), 0) AS percent_of_bases
FROM fated GROUP BY run_id, fate"""

ORACLES: dict[str, str] = {
    "filter_alignments": FILTER_ALIGNMENTS_SQL,
    "aligned_blocks": ALIGNED_BLOCKS_SQL,
    "base_depth": BASE_DEPTH_SQL,
    "dense_depth": DENSE_DEPTH_SQL,
    "mean_coverage": MEAN_COVERAGE_SQL,
    "coverage_breadth": COVERAGE_BREADTH_SQL,
    "round_stats": ROUND_STATS_SQL,
    "sample_summary": SAMPLE_SUMMARY_SQL,
    "failing_samples": FAILING_SAMPLES_SQL,
    "qc_summary_from_alignments": QC_SUMMARY_FROM_ALIGNMENTS_SQL,
    "sort_summary": SORT_SUMMARY_SQL,
    "run_overview": RUN_OVERVIEW_SQL,
    "sample_history": SAMPLE_HISTORY_SQL,
    "contig_coverage": CONTIG_COVERAGE_SQL,
    "depth_histogram": DEPTH_HISTOGRAM_SQL,
    "low_coverage_intervals": LOW_COVERAGE_INTERVALS_SQL,
    "mapping_rate": MAPPING_RATE_SQL,
    "scan_fasta": SCAN_FASTA_SQL,
    "genome_composition": GENOME_COMPOSITION_SQL,
    "contig_rank": CONTIG_RANK_SQL,
    "genome_index": GENOME_INDEX_SQL,
    "contig_groups": CONTIG_GROUPS_SQL,
    "cap_depth": CAP_DEPTH_SQL,
    "downsample_track": DOWNSAMPLE_TRACK_SQL,
    "coverage_track": COVERAGE_TRACK_SQL,
    "large_contigs": LARGE_CONTIGS_SQL,
    "keep_large_contigs": KEEP_LARGE_CONTIGS_SQL,
    "track_extent": TRACK_EXTENT_SQL,
    "scan_regions": SCAN_REGIONS_SQL,
    "region_groups": REGION_GROUPS_SQL,
    "locate_regions": LOCATE_REGIONS_SQL,
    "region_lanes": REGION_LANES_SQL,
    "region_labels": REGION_LABELS_SQL,
    "region_track": REGION_TRACK_SQL,
    "amplicon_coverage": AMPLICON_COVERAGE_SQL,
    "amplicon_dropouts": AMPLICON_DROPOUTS_SQL,
    "sheet_columns": SHEET_COLUMNS_SQL,
    "missing_sheet_columns": MISSING_SHEET_COLUMNS_SQL,
    "clean_barcodes": CLEAN_BARCODES_SQL,
    "invalid_barcodes": INVALID_BARCODES_SQL,
    "duplicate_barcodes": DUPLICATE_BARCODES_SQL,
    "detect_kit": DETECT_KIT_SQL,
    "resolve_reference": RESOLVE_REFERENCE_SQL,
    "sheet_violations": SHEET_VIOLATIONS_SQL,
    "scan_run_files": SCAN_RUN_FILES_SQL,
    "path_fields": PATH_FIELDS_SQL,
    "check_run_layout": CHECK_RUN_LAYOUT_SQL,
    "derive_barcodes": DERIVE_BARCODES_SQL,
    "workflow_table": WORKFLOW_TABLE_SQL,
    "unprocessed_files": UNPROCESSED_FILES_SQL,
    "processed_file_count": PROCESSED_FILE_COUNT_SQL,
    "processed_files_missing": PROCESSED_FILES_MISSING_SQL,
    "run_completion_status": RUN_COMPLETION_STATUS_SQL,
    "late_files": LATE_FILES_SQL,
    "scan_sample_sheets": SCAN_SAMPLE_SHEETS_SQL,
    "clean_sample_sheet": CLEAN_SAMPLE_SHEET_SQL,
    "snapshot_sample_sheet": SNAPSHOT_SAMPLE_SHEET_SQL,
    "scan_depth": SCAN_DEPTH_SQL,
    "depth_file_mean_breadth": DEPTH_FILE_MEAN_BREADTH_SQL,
    "stack_sample_stats": STACK_SAMPLE_STATS_SQL,
    "qc_report_from_depth_files": QC_REPORT_FROM_DEPTH_FILES_SQL,
    "scan_fastq": SCAN_FASTQ_SQL,
    "sample_yield": SAMPLE_YIELD_SQL,
    "read_length_quantiles": READ_LENGTH_QUANTILES_SQL,
    "stream_reads": STREAM_READS_SQL,
    "duplicate_input_files": DUPLICATE_INPUT_FILES_SQL,
    "approx_depth_quantiles": APPROX_DEPTH_QUANTILES_SQL,
    "alignment_store_build": ALIGNMENT_STORE_BUILD_SQL,
    "merge_alignments": MERGE_ALIGNMENTS_SQL,
    "depth_store_build": DEPTH_STORE_BUILD_SQL,
    "resume_after_stop": RESUME_AFTER_STOP_SQL,
    "live_alignment_monitor": LIVE_ALIGNMENT_MONITOR_SQL,
    "stream_depth": STREAM_DEPTH_SQL,
    "coverage_progress": COVERAGE_PROGRESS_SQL,
    "time_to_qc_pass": TIME_TO_QC_PASS_SQL,
    "publish_report": PUBLISH_REPORT_SQL,
    "run_setup": RUN_SETUP_SQL,
    "depth_uniformity": DEPTH_UNIFORMITY_SQL,
    "region_dropout_counts": REGION_DROPOUT_COUNTS_SQL,
    "region_dropout_history": REGION_DROPOUT_HISTORY_SQL,
    "pooled_sample_coverage": POOLED_SAMPLE_COVERAGE_SQL,
    "sequencing_forecast": SEQUENCING_FORECAST_SQL,
    "repair_alignment_store": REPAIR_ALIGNMENT_STORE_SQL,
    "read_fates": READ_FATES_SQL,
}
