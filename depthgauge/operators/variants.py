"""Where the mapped reads of a sample differ from its genome, with the support of each difference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.operators.consensus import BASES, PLACES, contigs_of, laid_letters, records_with_letters, slices, walk
from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.operators.ranking import stored
from depthgauge.operators.stats import with_settings

SHOWN = ("run_id string, barcode string, contig string, pos long, kind string, size long, alt string, n long, "
         "a long, c long, g long, t long, rest long")
PLACE, DELETION, INSERTION = "place", "deletion", "insertion"
PART_LETTERS = 2_000_000  # read letters for each task that sums them, so a task's memory does not grow with the reads


def _shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the records of each slice show, summed: letters and gaps (in ``rest``) by position, deletions by size, insertions by letters."""
    code = np.full(256, 4)
    for i, base in enumerate(BASES):
        code[[ord(base), ord(base.lower())]] = i
    for part in slices(batches):
        names, owner = contigs_of(part)
        seqs = part.column("seq").to_pylist()
        ops = walk(part.column("cigar").to_pylist(), part.column("pos").to_numpy())
        record, pos, letter = laid_letters(ops, seqs)
        gone = np.flatnonzero((ops.kind == "D") & (ops.size > 0))
        size = ops.size[gone]
        gaps = np.repeat(ops.at[gone], size) + np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        at, base = np.concatenate([pos, gaps]), np.concatenate([code[letter], np.full(len(gaps), 4)])
        whose = owner[np.concatenate([record, np.repeat(ops.record[gone], size)])]
        inside = (at > 0) & (at < PLACES)
        places, place = np.unique(whose[inside] * PLACES + at[inside], return_inverse=True)
        counts = np.bincount(place * 5 + base[inside], minlength=len(places) * 5).reshape(-1, 5)
        own, at = np.divmod(places, PLACES)
        found = [(PLACE, own, at, np.zeros(len(own), np.int64), [""] * len(own), np.zeros(len(own), np.int64), counts)]
        rows, n = np.unique(np.stack((owner[ops.record[gone]], ops.at[gone], size)), axis=1, return_counts=True)
        found.append((DELETION, *rows, [""] * len(n), n, np.zeros((len(n), 5), np.int64)))
        added: dict[tuple[int, int, str], int] = {}
        for i in np.flatnonzero(ops.kind == "I").tolist():
            text = seqs[ops.record[i]][ops.read_at[i]:ops.read_at[i] + ops.size[i]].upper()
            if text:
                key = (int(owner[ops.record[i]]), int(ops.at[i]) - 1, text)
                added[key] = added.get(key, 0) + 1
        own, at, text = zip(*added, strict=True) if added else ((), (), ())
        found.append((INSERTION, np.array(own, np.int64), np.array(at, np.int64), np.zeros(len(own), np.int64), list(text),
                      np.array(list(added.values()), np.int64), np.zeros((len(own), 5), np.int64)))
        for kind, own, at, size, alt, n, counts in found:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x[k] for x in names], pa.string()).take(pa.array(own, pa.int64())) for k in range(3)), pa.array(at, pa.int64()),
                 pa.array([kind] * len(n), pa.string()), pa.array(size, pa.int64()), pa.array(alt, pa.string()), pa.array(n, pa.int64()),
                 *(pa.array(counts[:, k], pa.int64()) for k in range(5))],
                names=[c.split()[0] for c in SHOWN.split(", ")])


def sample_variants(records: DataFrame, sample_ctgs: DataFrame, genome_letters: DataFrame, runs: DataFrame,
                    part_letters: int = PART_LETTERS) -> DataFrame:
    """One row per sample, contig and difference: run_id, barcode, contig, pos, kind, ref, alt, support, depth, called.

    A substitution lays A, C, G or T on another of them.  A deletion stands at its first position with the genome's letters
    as ``ref``, an insertion at the position before it with its own letters as ``alt``.  ``depth`` counts the records that
    lay a letter on the position or delete it.  A difference is ``called`` where depth reaches the run's threshold and more
    than half of it shows the difference.  ``records`` are as in :func:`~depthgauge.operators.consensus.letter_counts`;
    ``genome_letters`` has fasta_path, contig, gpos and kmer (one upper-case letter a row).  Repeated records count each time.

    The records are walked once, in as many tasks as their letters need, and all that is shown at a position is summed in
    one row.  Positions that show a difference are written to the work folder, and the rest of the job reads only them.
    """
    place = [*SAMPLE_KEY, "contig", "pos"]
    ctgs = sample_ctgs.select(*SAMPLE_KEY, "ref_id", "contig", "length")
    lettered = stored(records_with_letters(records), "records_with_letters")  # read for its size, its ranges and its letters
    letters = lettered.agg(F.sum(F.length("seq"))).first()[0] or 0
    parts = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), letters // part_letters + 1)
    # Neighbouring records are walked together and so share their sums; ranges cut through a sample of any size.
    order = [*place, "cigar", "seq"]
    shown = lettered.repartitionByRange(parts, *order).sortWithinPartitions(*place).mapInArrow(_shown, SHOWN).join(ctgs, [*SAMPLE_KEY, "contig"])
    shown = shown.filter(F.col("pos").between(1, F.col("length")))
    # A deletion that runs past its contig ends there.
    size = F.least(F.col("size"), F.col("length") - F.col("pos") + 1).alias("size")
    counts = [*BASES.lower(), "rest"]
    summed = shown.repartition(parts, "ref_id", "contig", "pos").groupBy(*place, "ref_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.collect_list(F.when(F.col("kind") != PLACE, F.struct("kind", size, "alt", "n"))).alias("others"))
    own = genome_letters.select(F.col("fasta_path").alias("ref_id"), "contig", F.col("gpos").alias("at"), F.col("kmer").alias("own"))
    known = own.filter(F.col("own").isin(*BASES)).groupBy("ref_id", "contig", F.col("at").alias("pos")).agg(F.collect_list("own").alias("own"))
    laid = F.filter(F.array(*[F.struct(F.lit(b).alias("alt"), F.col(b.lower()).alias("support")) for b in BASES]), lambda x: x["support"] > 0)
    swaps = F.flatten(F.transform("own", lambda o: F.transform(
        F.filter(laid, lambda x: x["alt"] != o), lambda x: F.struct(o.alias("ref"), x["alt"].alias("alt"), x["support"].alias("support")))))
    differing = summed.join(known, ["ref_id", "contig", "pos"], "left").select(
        *place, "ref_id", sum((F.col(c) for c in counts), F.lit(0)).cast("long").alias("depth"), "others",
        F.coalesce(swaps, F.array().cast("array<struct<ref:string,alt:string,support:bigint>>")).alias("swaps"))
    differing = stored(differing.filter((F.size("others") > 0) | (F.size("swaps") > 0)), "differing_positions")

    swapped = differing.select(*place, "depth", F.inline("swaps")).select(
        *place, F.lit("substitution").alias("kind"), "ref", "alt", "support", "depth")
    others = differing.select(*place, "ref_id", "depth", F.inline("others")).groupBy(*place, "ref_id", "depth", "kind", "size", "alt").agg(
        F.sum("n").alias("support"))
    # Every deleted stretch is looked up once, however many samples show it.
    gone = others.filter(F.col("kind") == DELETION)
    stretch = ["ref_id", "contig", "pos", "size"]
    spans = gone.select(*stretch).distinct().withColumn("at", F.explode(F.sequence("pos", F.col("pos") + F.col("size") - 1)))
    texts = spans.join(own, ["ref_id", "contig", "at"]).groupBy(*stretch).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "own")))["own"], "").alias("ref"))
    deleted = gone.join(texts, stretch).select(*place, "kind", "ref", "alt", "support", "depth")
    inserted = others.filter(F.col("kind") == INSERTION).select(*place, "kind", F.lit("").alias("ref"), "alt", "support", "depth")

    found = with_settings(swapped.unionByName(deleted).unionByName(inserted), runs)
    return found.select(*place, "kind", "ref", "alt", "support", "depth",
                        ((F.col("depth") >= F.col("threshold")) & (F.col("support") * 2 > F.col("depth"))).alias("called"))
