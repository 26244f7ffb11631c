"""Placing raw reads on their sample's genome with a distributed seed join.

This is a seed-and-chain placement in the spirit of minimap2, not a
base-level aligner:

1. minimizers: of every ``WINDOW`` neighbouring k-mers, the one with the least
   hash, a k-mer and its reverse complement being one.  Genome and reads are
   thinned by the same rule, so a shared stretch gives shared seeds;
2. an equi-join of both on (genome, seed) - no candidate is dropped;
3. per read, strand and contig, seeds whose diagonals (genome position minus
   read position) lie close together are chained: the longest series that
   runs in the same order on both;
4. the longest chain wins (ties: contig, position, strand).  Its span,
   extended to the read's ends, becomes the alignment, with flag 0 or 16.
   Where its diagonal jumps, the CIGAR has a deletion or an insertion.  Other
   reads become unmapped rows (flag 4).

The CIGAR describes covered genome positions, which is what depth needs; it
is not a base-level alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import FLAG_REVERSE, FLAG_UNMAPPED, NON_PRIMARY_FLAGS
from depthgauge.sources.fasta import sequence_lines

K = 15
#: Neighbouring k-mers of which one becomes a seed; shorter reads than K + WINDOW - 1 bases have none.
WINDOW = 5
#: Genome lines that are cut into seeds together.
CHUNK_LINES = 1000
#: Seeds of one chain may shift by this many bases from one to the next in order of their diagonals.
MAX_SHIFT = 500
#: A shift from which on the CIGAR shows it.
MIN_GAP = 20

BASE = np.full(256, 4, np.int64)
BASE[list(b"ACGTacgt")] = [0, 1, 2, 3] * 2


def genome_kmers(genome_lines: DataFrame, k: int = K, any_letter: bool = False) -> DataFrame:
    """Every k-mer of every contig: fasta_path, contig, gpos (1-based start), kmer; those of A, C, G and T or of any letters.

    Each sequence line is extended with the k-1 bases after it, over as many
    lines as that takes, so k-mers that cross line breaks are kept.  Lines are numbered by a
    window per contig, which suits reference genomes of bacterial size and
    larger contigs split into files of their own.
    """
    lines = sequence_lines(genome_lines).filter(F.length("bases") > 0)
    w = Window.partitionBy("fasta_path", "contig_ord").orderBy("line_no")
    lines = lines.select(
        "fasta_path", "contig", "contig_ord", F.upper("bases").alias("bases"),
        F.coalesce(F.sum(F.length("bases")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("offset"),
        F.upper(F.array_join(F.collect_list("bases").over(w.rowsBetween(0, k - 1)), "")).alias("text"),
    )
    starts = F.sequence(F.lit(1), F.length("bases"))
    kmers = lines.select(
        "fasta_path", "contig", "offset", "text", F.explode(starts).alias("i"))
    out = kmers.select(
        "fasta_path", "contig", (F.col("offset") + F.col("i")).cast("long").alias("gpos"),
        F.substring("text", F.col("i"), k).alias("kmer"))
    return out.filter((F.length("kmer") == k) & (F.lit(any_letter) | F.col("kmer").rlike("^[ACGT]+$")))


def canonical_kmers(text: np.ndarray, k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each k-mer, the same for its reverse complement; whether that gave it (1); and whether all letters are A, C, G or T."""
    base = BASE[text]
    n = max(len(base) - k + 1, 0)
    forward, backward, bad = np.zeros(n, np.int64), np.zeros(n, np.int64), np.concatenate([[0], np.cumsum(base > 3)])
    for i in range(k):
        forward = forward << 2 | base[i:i + n] & 3
        backward |= (3 - base[i:i + n] & 3) << 2 * i
    return np.minimum(forward, backward), (backward < forward).astype(np.int64), bad[k:k + n] == bad[:n]


def minimizers(text: np.ndarray, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, hashes and strands (1: the reverse complement was hashed) of the seeds of a sequence of letters.

    Windows with anything but A, C, G and T have no seed.  Of equal hashes the leftmost counts.
    """
    code, strand, known = canonical_kmers(text, k)
    n, mask = len(code), (1 << 2 * k) - 1
    if n < window:
        return (np.zeros(0, np.int64),) * 3
    for factor in (0x2C1B3C6D, 0x297A2D39):  # odd factors and shifts keep different k-mers different
        code = code * factor & mask
        code ^= code >> k
    keys = code << 32 | np.arange(n)
    least = keys[:n - window + 1]
    for i in range(1, window):
        least = np.minimum(least, keys[i:n - window + 1 + i])
    bad = np.concatenate([[0], np.cumsum(~known)])
    least = least[bad[window:] == bad[:len(least)]]
    at = np.unique(least & 0xFFFFFFFF)
    return at, code[at], strand[at]


def _genome_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        text = np.frombuffer((row["before"] + row["bases"] + row["after"]).encode("ascii", "replace"), np.uint8)
        at, seed, strand = minimizers(text)
        at -= len(row["before"])
        own = (at >= 0) & (at < len(row["bases"]))
        n = int(own.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["fasta_path"]] * n, pa.string()), pa.array([row["contig"]] * n, pa.string()),
             pa.array(at[own] + row["start"] + 1), pa.array(seed[own]), pa.array(strand[own])], ["ref_id", "contig", "gpos", "seed", "gstrand"])


def genome_chunks(genome_lines: DataFrame, chunk_lines: int, behind: int, ahead: int) -> DataFrame:
    """Contigs in chunks of lines: fasta_path, contig, start (bases before it), bases, and the bases ``before`` and ``after``.

    A chunk knows up to ``behind`` and ``ahead`` bases beside it, so a chromosome is spread over many tasks and has the same
    k-mers as in one piece.
    """
    lines = sequence_lines(genome_lines).filter(F.length("bases") > 0)
    key = ["fasta_path", "contig_ord", "contig"]
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "bases")))
    chunks = lines.groupBy(*key, F.expr(f"line_no div {chunk_lines}").alias("chunk")).agg(
        F.array_join(F.transform(ordered, lambda x: x["bases"]), "").alias("bases"))
    # One short row per chunk: its length and its outermost bases, which are all that its neighbours need.
    edges = chunks.select(*key, "chunk", F.length("bases").alias("n"), F.left("bases", F.lit(ahead)).alias("head"),
                          F.right("bases", F.lit(behind)).alias("tail"))
    w = Window.partitionBy(*key).orderBy("chunk")
    edges = edges.select(
        *key, "chunk", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.right(F.array_join(F.collect_list("tail").over(w.rowsBetween(-max(behind, 1), -1)), ""), F.lit(behind)).alias("before"),
        F.left(F.array_join(F.collect_list("head").over(w.rowsBetween(1, ahead)), ""), F.lit(ahead)).alias("after"))
    return chunks.join(edges, [*key, "chunk"]).select("fasta_path", "contig", "start", "before", "bases", "after")


def genome_seeds(genome_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The seeds of every contig: ref_id, contig, gpos (1-based start), seed, gstrand."""
    rows = genome_chunks(genome_lines, chunk_lines, WINDOW - 1, K + WINDOW - 2)
    return rows.mapInArrow(_genome_seeds, "ref_id string, contig string, gpos long, seed long, gstrand long")


def _read_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per seed of each read, as narrow as it can be: ``size`` holds the read's length and number of seeds, ``place`` position and strand."""
    names = ["ref_id", "read_a", "read_b"]
    for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
        texts = [np.frombuffer((seq or "").encode("ascii", "replace"), np.uint8) for seq in batch["seq"].to_pylist()]
        found = [minimizers(text) for text in texts]
        counts = np.array([len(at) for at, _, _ in found])
        own = batch.select(names).take(pa.array(np.repeat(np.arange(len(texts)), counts)))
        size = np.repeat(np.array([len(text) for text in texts]) << 32 | counts, counts)
        at, seed, strand = (np.concatenate(column) for column in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(size), pa.array(at << 1 | strand), pa.array(seed)], [*names, "size", "place", "seed"])


def longest_chain(gpos: np.ndarray, qpos: np.ndarray) -> np.ndarray:
    """Indexes of the most seeds that ascend in both positions; ``gpos`` is sorted, equal ones by falling ``qpos``."""
    if (np.diff(qpos) > 0).all():
        return np.arange(len(qpos))
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(qpos)
    for i, q in enumerate(qpos.tolist()):
        k = bisect_left(ends, q)
        before[i] = last[k - 1] if k else -1
        ends[k:k + 1], last[k:k + 1] = [q], [i]
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def _cigar(gpos: np.ndarray, qpos: np.ndarray, start: int, end: int) -> str:
    """Matches over the span, with a deletion or insertion behind each seed after which the diagonal jumps."""
    shift, out = np.diff(gpos - qpos), []
    for i in np.flatnonzero(np.abs(shift) >= MIN_GAP).tolist():
        edge = int(gpos[i]) + K
        out.append(f"{edge - start}M{abs(int(shift[i]))}{'D' if shift[i] > 0 else 'I'}")
        start = edge + max(int(shift[i]), 0)
    return "".join(out) + (f"{end - start + 1}M" if end >= start else "")


def _place(hits: dict[str, np.ndarray], read_length: int, least: int) -> tuple | None:
    """Contig number, strand, position and CIGAR of a read by its hits, or None."""
    contig = hits["contig_nr"]
    gpos, strand = hits["gpos"], hits["gstrand"] ^ hits["qstrand"]
    qpos = np.where(strand == 1, read_length - K - hits["qpos"], hits["qpos"])
    diagonal = gpos - qpos
    order = np.lexsort((diagonal, strand, contig))
    new = (np.diff(contig[order]) != 0) | (np.diff(strand[order]) != 0) | (np.diff(diagonal[order]) > MAX_SHIFT)
    groups, best = np.split(order, np.flatnonzero(new) + 1), None
    for group in sorted(groups, key=len, reverse=True):
        if len(group) < max(least, best[0][0] if best else 0):
            break
        group = group[np.lexsort((-qpos[group], gpos[group]))]
        chain = group[longest_chain(gpos[group], qpos[group])]
        rank = (len(chain), -int(contig[chain[0]]), -int(gpos[chain[0]]), -int(strand[chain[0]]))
        if len(chain) >= least and (best is None or rank > best[0]):
            best = rank, chain
    if best is None:
        return None
    chain = best[1]
    start = max(1, int(diagonal[chain[0]]))
    end = min(int(gpos[chain[-1]] + read_length - qpos[chain[-1]]) - 1, int(hits["length"][chain[0]]))
    return int(contig[chain[0]]), int(strand[chain[0]]), start, _cigar(gpos[chain], qpos[chain], start, end)


def _placed(min_seeds: int):
    names = ["ref_id", "read_a", "read_b", "contig_nr", "strand", "pos", "cigar"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                hits, size = batch["hits"][i].values, batch["size"][i].as_py()
                genome, read, length = (hits.field(c).to_numpy(zero_copy_only=False) for c in ("genome", "read", "contig"))
                columns = {"gpos": genome >> 1, "gstrand": genome & 1, "qpos": read >> 1, "qstrand": read & 1,
                           "contig_nr": length & 0xFFFFFF, "length": length >> 24}
                place = _place(columns, size >> 32, min(min_seeds, size & 0xFFFFFFFF))
                if place:
                    found.append((*(batch[c][i].as_py() for c in names[:3]), *place))
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)
    return run


def map_reads(reads: DataFrame, seeds: DataFrame, contig_lengths: DataFrame, min_seeds: int = 3) -> DataFrame:
    """Alignment rows for reads placed on their sample's genome.

    ``reads`` has run_id, barcode, ref_id, path, record_no, read_id, seq;
    ``seeds`` comes from :func:`genome_seeds`; ``contig_lengths`` has
    fasta_path, contig, length.  A chain needs ``min_seeds`` seeds, or all of a
    short read that has fewer.  Returns rows shaped like the alignments table
    (source_file is the read file's path), one per read.
    """
    # Seeds are many, so their rows name a read by 128 bits of hashes, not by its path, and a contig by its number in its genome.
    read = [F.xxhash64("path", F.col("record_no").cast("int")).alias("read_a"), F.xxhash64(F.lit("second"), "path", F.col("record_no").cast("int")).alias("read_b")]
    rkey = ["ref_id", "read_a", "read_b"]
    own = reads.where("ref_id IS NOT NULL AND path IS NOT NULL AND record_no IS NOT NULL").select("ref_id", *read, "seq")
    own = own.mapInArrow(_read_seeds, "ref_id string, read_a long, read_b long, size long, place long, seed long")
    contigs = contig_lengths.select(F.col("fasta_path").alias("ref_id"), "contig", "length", F.dense_rank().over(
        Window.partitionBy("fasta_path").orderBy("contig")).cast("long").alias("contig_nr"))
    known = seeds.join(contigs, ["ref_id", "contig"]).select(
        "ref_id", "seed", F.expr("gpos * 2 + gstrand").alias("genome"), F.expr("length * 16777216 + contig_nr").alias("contig"))
    hits = own.join(known, ["ref_id", "seed"]).groupBy(*rkey, "size").agg(
        F.collect_list(F.struct("genome", F.col("place").alias("read"), "contig")).alias("hits"))
    placed = hits.mapInArrow(_placed(min_seeds), "ref_id string, read_a long, read_b long, contig_nr long, strand int, pos long, cigar string")
    placed = placed.join(contigs.select("ref_id", "contig_nr", "contig").distinct(), ["ref_id", "contig_nr"])
    out = reads.select("run_id", "barcode", "ref_id", "path", "record_no", "read_id", *read).join(placed, rkey, "left")
    mapped = F.col("contig").isNotNull()
    return out.select(
        "run_id", "barcode", "ref_id", F.col("path").alias("source_file"), "read_id",
        F.when(mapped, F.when(F.col("strand") == 1, F.lit(FLAG_REVERSE)).otherwise(F.lit(0)))
        .otherwise(F.lit(FLAG_UNMAPPED)).cast("int").alias("flag"),
        F.coalesce("contig", F.lit("*")).alias("contig"), F.coalesce("pos", F.lit(0)).cast("long").alias("pos"),
        F.lit(None).cast("int").alias("mapq"), F.coalesce("cigar", F.lit("*")).alias("cigar"))


def mapping_accuracy(records: DataFrame, typed_reads: DataFrame, seeds: DataFrame, contig_lengths: DataFrame) -> DataFrame:
    """Placements by :func:`map_reads` beside an aligner's, per genome.

    ``records`` are the aligner's, with ref_id and source_file.  Compared are reads with exactly one primary record and
    one FASTQ record.  Columns: ref_id, reads, aligned (mapped by the aligner), same_place (same contig and strand),
    same_percent, median_start_error (of the leftmost positions, over same_place) and only_here (mapped by map_reads alone).
    """
    key = ["ref_id", "source_file", "read_id"]
    primary = records.filter(F.col("flag").bitwiseAND(F.lit(NON_PRIMARY_FLAGS)) == 0).groupBy(*key).agg(
        F.count("*").alias("n"), *[F.first(c).alias(f"known_{c}") for c in ("flag", "contig", "pos")]).filter("n = 1").drop("n")
    single = typed_reads.groupBy(F.col("path").alias("source_file"), "read_id").agg(
        F.count("*").alias("n"), F.first("record_no").alias("record_no"), F.first("seq").alias("seq")).filter("n = 1").drop("n")
    compared = primary.join(single, ["source_file", "read_id"])
    reads = compared.select(F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("string").alias("barcode"), "ref_id",
                            F.col("source_file").alias("path"), "record_no", "read_id", "seq")
    both = map_reads(reads, seeds, contig_lengths).join(primary, key)
    aligned = F.col("known_flag").bitwiseAND(F.lit(FLAG_UNMAPPED)) == 0
    here = F.col("flag") != FLAG_UNMAPPED
    same = aligned & here & (F.col("contig") == F.col("known_contig")) & (
        F.col("flag").bitwiseAND(F.lit(FLAG_REVERSE)) == F.col("known_flag").bitwiseAND(F.lit(FLAG_REVERSE)))
    out = both.groupBy("ref_id").agg(
        F.count("*").alias("reads"), F.count_if(aligned).alias("aligned"), F.count_if(same).alias("same_place"),
        F.median(F.when(same, F.abs(F.col("pos") - F.col("known_pos")))).alias("median_start_error"),
        F.count_if(here & ~aligned).alias("only_here"))
    return out.select("ref_id", "reads", "aligned", "same_place",
                      F.when(F.col("aligned") > 0, F.col("same_place") * 100 / F.col("aligned")).alias("same_percent"),
                      "median_start_error", "only_here")
