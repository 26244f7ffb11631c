"""Consensus genomes: the letter most reads lay on each position of a sample's genome."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import CIGAR_COVERING_OPS, CIGAR_SKIPPING_OPS
from depthgauge.functions.rounding import int_div
from depthgauge.operators.depth import SAMPLE_KEY, filter_alignments
from depthgauge.operators.stats import with_settings

BASES = "ACGT"
TILE = 10_000  # positions whose letters are put together in one step
SLICE = 1 << 21  # read letters walked at a time
PLACES = 1 << 40  # more than the positions of any contig

LAID = "run_id string, barcode string, contig string, pos long, a long, c long, g long, t long"
OPERATION = re.compile(r"([0-9]+)([MIDNSHP=X])")


class Walk(NamedTuple):
    """CIGAR operations of several records, in order: the record's number, kind and size, and where each begins."""

    record: np.ndarray
    kind: np.ndarray
    size: np.ndarray
    at: np.ndarray  # contig position
    read_at: np.ndarray  # letters of the read before it


def walk(cigars: list[str], starts: np.ndarray) -> Walk:
    """The operations of each CIGAR, whose record begins at its contig position in ``starts``."""
    ops = [OPERATION.findall(c) for c in cigars]
    record = np.repeat(np.arange(len(ops)), [len(o) for o in ops])
    size = np.array([int(n) for own in ops for n, _ in own], np.int64)
    kind = np.array([k for own in ops for _, k in own], "U1")
    covers = np.isin(kind, list(CIGAR_COVERING_OPS))
    on_contig = np.where(covers | np.isin(kind, list(CIGAR_SKIPPING_OPS)), size, 0)
    on_read = np.where(covers | np.isin(kind, ["I", "S"]), size, 0)
    first = np.searchsorted(record, np.arange(len(ops)))

    def before(steps: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(steps)])
        return total[:-1] - total[first][record]

    return Walk(record, kind, size, starts[record] + before(on_contig), before(on_read))


def laid_letters(ops: Walk, seqs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Record number, contig position and letter (byte) of every read letter that the operations lay on a position."""
    covers = np.isin(ops.kind, list(CIGAR_COVERING_OPS))
    record, at, read_at = ops.record[covers], ops.at[covers], ops.read_at[covers]
    lengths = np.array([len(s) for s in seqs], np.int64)
    fits = np.clip(np.minimum(ops.size[covers], lengths[record] - read_at), 0, None)  # a read may end before its CIGAR
    step = np.arange(int(fits.sum())) - np.repeat(np.cumsum(fits) - fits, fits)
    text = np.frombuffer("".join(seqs).encode("ascii", "replace"), np.uint8)
    offset = (np.cumsum(lengths) - lengths)[record] + read_at
    return np.repeat(record, fits), np.repeat(at, fits) + step, text[np.repeat(offset, fits) + step]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` letters of ``seq``."""
    for batch in batches:
        ends = np.cumsum([len(s) for s in batch.column("seq").to_pylist()])
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(size, ends[-1] if len(ends) else 0, size)),
                                         [batch.num_rows]]))
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield batch.slice(lo, hi - lo)


def contigs_of(part: pa.RecordBatch) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """The distinct (run_id, barcode, contig) of a batch, and the number of each row's."""
    owners: dict[tuple, int] = {}
    keys = zip(*(part.column(c).to_pylist() for c in (*SAMPLE_KEY, "contig")), strict=True)
    owner = np.array([owners.setdefault(k, len(owners)) for k in keys], np.int64)
    return list(owners), owner


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters per sample, contig and position, summed within slices of the batches."""
    code = np.full(256, -1)
    for i, base in enumerate(BASES):
        code[[ord(base), ord(base.lower())]] = i
    for part in slices(batches):
        names, owner = contigs_of(part)
        ops = walk(part.column("cigar").to_pylist(), part.column("pos").to_numpy())
        record, pos, letter = laid_letters(ops, part.column("seq").to_pylist())
        base = code[letter]
        known = (base >= 0) & (pos > 0) & (pos < PLACES)
        # Owner and position in one number take a fraction of the memory that rows of two columns need to be told apart.
        places, place = np.unique(owner[record[known]] * PLACES + pos[known], return_inverse=True)
        counts = np.bincount(place * 4 + base[known], minlength=len(places) * 4).reshape(-1, 4)
        places = np.divmod(places, PLACES)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([names[i][k] for i in places[0]], pa.string()) for k in range(3)),
             pa.array(places[1], pa.int64()), *(pa.array(counts[:, k], pa.int64()) for k in range(4))],
            names=["run_id", "barcode", "contig", "pos", "a", "c", "g", "t"])


def records_with_letters(records: DataFrame) -> DataFrame:
    """Records that count toward depth and have a sequence: run_id, barcode, contig, pos, cigar and seq."""
    counted = filter_alignments(records).filter((F.col("seq") != "*") & F.col("pos").isNotNull() & F.col("cigar").isNotNull())
    return counted.select(*SAMPLE_KEY, "contig", "pos", "cigar", "seq")


def letter_counts(records: DataFrame) -> DataFrame:
    """How often A, C, G and T (any case) lie on each position: run_id, barcode, contig, pos, a, c, g, t.

    ``records`` has run_id, barcode, flag, contig, pos, cigar and seq.  Records that do not count toward depth or have
    no sequence are left out; repeated records count each time.  Tasks sum their own records before the shuffle.
    """
    laid = records_with_letters(records).mapInArrow(_count_letters, LAID)
    return laid.groupBy(*SAMPLE_KEY, "contig", "pos").agg(*[F.sum(b).alias(b) for b in BASES.lower()])


def consensus_genomes(counts: DataFrame, sample_ctgs: DataFrame, genome_bases: DataFrame, runs: DataFrame) -> DataFrame:
    """One consensus sequence per sample and contig: run_id, barcode, contig, sequence, called, changes.

    Each position has the most frequent letter, ``n`` where there is none or a tie.  Letters are upper case (``called``)
    where at least the run's threshold of letters lie; ``changes`` counts those that differ from the genome's own letter.
    ``genome_bases`` has fasta_path, contig, gpos and kmer (one upper-case letter a row).
    """
    ctgs = sample_ctgs.select(*SAMPLE_KEY, "ref_id", "contig", "length")
    c = with_settings(counts.join(ctgs, [*SAMPLE_KEY, "contig"]).filter(F.col("pos").between(1, F.col("length"))), runs)
    most = F.greatest(*BASES.lower())
    winners = F.concat(*[F.when(F.col(b.lower()) == most, b).otherwise("") for b in BASES])
    c = c.select(*SAMPLE_KEY, "ref_id", "contig", "pos", F.when(F.length(winners) == 1, winners).alias("letter"),
                 (F.col("a") + F.col("c") + F.col("g") + F.col("t") >= F.col("threshold")).alias("deep"))
    own = genome_bases.select(F.col("fasta_path").alias("ref_id"), "contig", F.col("gpos").alias("pos"), F.col("kmer").alias("own"))
    c = c.filter(F.col("letter").isNotNull()).join(own, ["ref_id", "contig", "pos"], "left")
    c = c.withColumn("tile", int_div(F.col("pos") - 1, F.lit(TILE)))
    tile_key = [*SAMPLE_KEY, "contig", "tile"]
    last = F.coalesce(F.lag("pos").over(Window.partitionBy(*tile_key).orderBy("pos")), F.col("tile") * TILE)
    gap = F.repeat(F.lit("n"), (F.col("pos") - last - 1).cast("int"))
    c = c.withColumn("piece", F.concat(gap, F.when(F.col("deep"), F.col("letter")).otherwise(F.lower("letter"))))
    tiles = c.groupBy(*tile_key).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("pos", "piece")))["piece"], "").alias("text"),
        F.count_if("deep").alias("called"), F.count_if(F.col("deep") & (F.col("own") != F.col("letter"))).alias("changes"))
    every = ctgs.select(*SAMPLE_KEY, "contig", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), int_div(F.greatest(F.col("length") - 1, F.lit(0)), F.lit(TILE)))).alias("tile"))
    size = F.least(F.col("length") - F.col("tile") * TILE, F.lit(TILE)).cast("int")
    whole = every.join(tiles, tile_key, "left").withColumn("text", F.rpad(F.coalesce("text", F.lit("")), size, F.lit("n")))
    return whole.groupBy(*SAMPLE_KEY, "contig").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("tile", "text")))["text"], "").alias("sequence"),
        F.coalesce(F.sum("called"), F.lit(0)).alias("called"), F.coalesce(F.sum("changes"), F.lit(0)).alias("changes"))
