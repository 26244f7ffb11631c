"""CIGAR strings to covered reference intervals, as one native Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthgauge.config import CIGAR_COVERING_OPS, CIGAR_SKIPPING_OPS

CHUNK = 64  # operations walked before their blocks are set aside
BLOCK_TYPE = "array<struct<lo:bigint,hi:bigint>>"


def _sql_set(ops: str) -> str:
    return "(" + ", ".join(f"'{op}'" for op in ops) + ")"


def cigar_blocks(pos: str = "pos", cigar: str = "cigar") -> Column:
    """The reference intervals an alignment covers, as ``array<struct<lo, hi>>``.

    Walks the CIGAR in column ``cigar`` from the 1-based leftmost position in
    column ``pos``: covering operations (M, = and X) cover their length and
    advance, skipping operations (D and N) advance without covering, and I, S,
    H and P do neither.  Each maximal run of covered positions is one half-open
    block ``[lo, hi)``; covering operations that touch (for instance across an
    insertion) extend the same block.

    The walk is a higher-order ``aggregate`` that runs inside the JVM.  Adding to
    an array copies it, so the operations are walked in chunks whose blocks are
    flattened once at the end; time grows in proportion to the operations.  It is
    written as SQL text so that building it costs one call.
    """
    step = f"""
      (a, s) -> CASE
        WHEN s.n = 0 THEN a
        WHEN s.op IN {_sql_set(CIGAR_COVERING_OPS)}
          THEN named_struct('ref', a.ref + s.n, 'lo', coalesce(a.lo, a.ref), 'done', a.done)
        WHEN s.op IN {_sql_set(CIGAR_SKIPPING_OPS)}
          THEN named_struct('ref', a.ref + s.n, 'lo', cast(NULL as bigint), 'done',
            CASE WHEN a.lo IS NULL THEN a.done ELSE concat(a.done, array(named_struct('lo', a.lo, 'hi', a.ref))) END)
        ELSE a
      END"""
    sql = f"""
    element_at(transform(
      array(transform(regexp_extract_all(`{cigar}`, '([0-9]+)([MIDNSHP=X])', 0),
                      x -> named_struct('n', cast(substr(x, 1, length(x) - 1) as bigint), 'op', substr(x, -1, 1)))),
      ops -> aggregate(
        transform(sequence(0, cast(size(ops) div {CHUNK} as int)), k -> slice(ops, k * {CHUNK} + 1, {CHUNK})),
        named_struct('ref', cast(`{pos}` as bigint), 'lo', cast(NULL as bigint), 'parts', cast(array() as array<{BLOCK_TYPE}>)),
        (acc, chunk) -> element_at(transform(
          array(aggregate(chunk, named_struct('ref', acc.ref, 'lo', acc.lo, 'done', cast(array() as {BLOCK_TYPE})), {step})),
          a -> named_struct('ref', a.ref, 'lo', a.lo, 'parts', concat(acc.parts, array(a.done)))), 1),
        acc -> concat(flatten(acc.parts), CASE WHEN acc.lo IS NULL THEN cast(array() as {BLOCK_TYPE})
                                          ELSE array(named_struct('lo', acc.lo, 'hi', acc.ref)) END))), 1)
    """
    return F.expr(sql)
