"""Remove text that stands anywhere else too, found with suffix arrays.

Each byte covered by a string of ``LENGTH`` bytes that also starts at another
place, in the same or any other document, is removed.

Strings that are equal must meet in one task, and no task may hold them all:

* Of the short grams inside a string, the one with the smallest hash (the
  leftmost among equals) is its anchor.  Equal strings have equal anchors, so
  strings are dealt by anchor.  Neighbouring strings share theirs and travel as
  one stretch of text; stretches whose anchor stands nowhere else are dropped,
  and equal stretches travel once.
* Where different stretches share an anchor, a suffix array finds their common
  strings.  The text is read in blocks of 8 bytes, counted from the anchor, as
  letters; suffixes that share enough letters are then told apart by the few
  bytes before and after them, which makes the result exact to the byte.
* An anchor that more than ``MOST_STRETCHES`` different stretches share, such
  as one inside a very common passage, is not sorted in one task.  Its strings
  are counted one by one by digest, spread over all tasks.

The suffix array is built in linear time from groups of suffixes with the same
Lyndon prefix, see ``suffix_order``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.session import shared_dir

#: Bytes that a repeated string has at least.
LENGTH = 400
#: Bytes of the grams that anchors are chosen from; a power of two.
GRAM = 32
BLOCK = 8
MOST_STRETCHES = 8192
#: Bytes of text whose anchors are chosen, or that are sorted, together.
CHUNK = 1 << 18
SORTED = 1 << 21

_STRETCH = "doc binary, start long, n long, lead long, anchor long, digest long"
_FOUND = "anchor long, digest long, spans array<struct<start: long, end: long>>"


def suffix_order(letters: list[int], size: int) -> list[int]:
    """Positions of ``letters`` in the order of the suffixes that start there.

    Letters are below ``size``.  Zeros end texts: no suffix reaches beyond the
    next zero, the zeros themselves are left out, and equal suffixes stand in
    the order of their ends.  The last letter must be zero.

    A suffix's Lyndon prefix reaches to the next smaller suffix.  Groups of
    suffixes start out by first letter and are taken from the highest down.
    The position before a group's member that is not yet taken is its previous
    smaller suffix, whose prefix takes in the member's: such positions leave
    their group for one just above it, higher the more members they take in.
    When all are taken, each group has one Lyndon prefix, and suffixes within a
    group are ordered by what follows it: going up through the order, every
    suffix adds those for which it is the next smaller one to their groups.
    """
    n = len(letters)
    before = list(range(-1, n - 1))
    taken = bytearray(n + 1)  # one more, so that position -1 is never taken
    members: list[list[int]] = [[] for _ in range(size)]
    for position, letter in enumerate(letters):
        members[letter].append(position)
    group = list(letters)
    left = list(map(len, members))
    above, below = list(range(1, size + 1)), list(range(-1, size - 1))

    def raise_group(old: int) -> int:
        """A new group just above ``old``."""
        new, upper = len(members), above[old]
        members.append([])
        left.append(0)
        above.append(upper)
        below.append(old)
        above[old] = below[upper] = new
        return new

    order = []
    at = size - 1
    while at > 0:
        if left[at]:
            order.append(at)
            own = members[at]
            if left[at] < len(own):
                own = [position for position in own if group[position] == at]
            members[at] = []
            for position in own:
                taken[position] = 1
            smaller_ones = []
            for position in own:
                smaller = position - 1
                while taken[smaller]:
                    smaller = before[smaller]
                before[position] = smaller
                # An end takes in nothing, and a position alone in its group has its place.
                if smaller >= 0 and letters[smaller] and left[group[smaller]] > 1:
                    smaller_ones.append(smaller)
            if len(smaller_ones) == 1:
                counts = [(smaller_ones[0], 1)]
            else:
                # Those that take in fewer come later, and so stand nearer to their old group.
                counts = Counter(smaller_ones).most_common() if smaller_ones else ()
            raised: dict[tuple[int, int], int] = {}
            for position, count in counts:
                old = group[position]
                new = raised.get((old, count))
                if new is None:
                    new = raised[old, count] = raise_group(old)
                members[new].append(position)
                group[position] = new
                left[old] -= 1
                left[new] += 1
        at = below[at]
    for end in members[0]:
        position = end - 1
        while position >= 0 and letters[position]:
            members[group[position]].append(position)
            position = before[position]
    result = []
    for at in reversed(order):
        for position in members[at]:  # grows meanwhile where a prefix repeats itself
            smaller, stop = position - 1, before[position]
            while smaller != stop:
                members[group[smaller]].append(smaller)
                smaller = before[smaller]
        result += members[at]
    return result


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position on."""
    hashes, width = data.astype(np.uint64), 1
    while width < GRAM:
        mixed = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= hashes[width:] + np.uint64(0xD1B54A32D192ED03 + width)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        hashes, width = mixed, 2 * width
    return hashes ^ hashes >> np.uint64(32)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, n, lead, anchor) of the stretches of joined texts that end at ``ends``.

    The strings of LENGTH bytes that start at ``start`` and the ``n - 1``
    places after it have the same anchor, ``lead`` bytes after ``start``.
    """
    grams = LENGTH - GRAM + 1
    hashes = _gram_hashes(data)
    places = np.uint64((1 << 28) - 1)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    ranked = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    padded = np.concatenate([ranked, np.full(-len(ranked) % grams, 2**64 - 1, np.uint64)]).reshape(-1, grams)
    to_here = np.minimum.accumulate(padded, axis=1).ravel()
    from_here = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n_strings = len(data) - LENGTH + 1
    anchor_at = (np.minimum(from_here[:n_strings], to_here[grams - 1 : grams - 1 + n_strings]) & places).astype(np.int64)
    # Strings that reach into the next text don't count.
    counts = np.diff(ends, prepend=0)
    at = np.arange(n_strings)
    end = np.repeat(ends, counts)[:n_strings]
    inside = at + LENGTH <= end
    first = inside & np.r_[True, (anchor_at[1:] != anchor_at[:-1]) | ~inside[:-1]]
    start = np.flatnonzero(first)
    stop = np.minimum(np.r_[start[1:], n_strings], end[start] - LENGTH + 1)
    return start, stop - start, anchor_at[start] - start, hashes[anchor_at[start]].view(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text number, offset, piece), about CHUNK bytes each; long texts are cut with an overlap."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, CHUNK):
            piece = text[offset : offset + CHUNK + LENGTH - 1]
            group.append((number, offset, piece))
            size += len(piece)
            if size >= CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def _cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of texts, from batches of (doc, text)."""
    for batch in stream:
        for group in _pieces([text or b"" for text in batch.column(1).to_pylist()]):
            numbers, offsets, pieces = zip(*group)
            joined = b"".join(pieces)
            ends = np.cumsum([len(piece) for piece in pieces])
            start, n, lead, anchor = stretches(np.frombuffer(joined, np.uint8), ends)
            digests = [
                xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(start.tolist(), (start + n + LENGTH - 1).tolist())
            ]
            piece = np.searchsorted(ends, start, "right")
            start = start - (ends - [len(piece) for piece in pieces])[piece] + np.array(offsets)[piece]
            columns = [start, n, lead, anchor, np.array(digests, np.uint64).view(np.int64)]
            doc = batch.column(0).take(pa.array(np.array(numbers)[piece]))
            yield pa.RecordBatch.from_arrays(
                [doc, *map(pa.array, columns)], ["doc", "start", "n", "lead", "anchor", "digest"]
            )


def shared_strings(texts: list[bytes], lead: np.ndarray) -> list[np.ndarray]:
    """Per stretch, for each of its strings of LENGTH bytes, whether another of the stretches holds it too.

    Equal strings must lie equally far from the byte ``lead`` of their stretch.
    """
    full = (LENGTH - BLOCK + 1) // BLOCK  # blocks that any string holds whole
    # Each text starts so that blocks begin at its anchor, and a block of zeros ends it.
    fronts = (-lead) % BLOCK
    sizes = np.array([len(text) for text in texts])
    blocks = -(-(fronts + sizes) // BLOCK) + 1
    firsts = np.cumsum(blocks) - blocks
    data = b"".join(
        bytes(front) + text + bytes(size * BLOCK - front - len(text))
        for front, text, size in zip(fronts.tolist(), texts, blocks.tolist())
    )
    words = np.frombuffer(data + bytes(BLOCK * (full + 1)), np.uint64)
    distinct, letters = np.unique(words, return_inverse=True)
    letters = letters + 1
    ends = firsts + blocks - 1
    letters[ends] = 0
    order = np.array(suffix_order(letters[: ends[-1] + 1].tolist(), len(distinct) + 1))
    owner = np.repeat(np.arange(len(texts)), blocks)
    order = order[ends[owner[order]] - order >= full]

    # Neighbours in the order that share all full blocks form a set.
    same = np.arange(1, len(order))
    for block in range(full):
        same = same[letters[order[same - 1] + block] == letters[order[same] + block]]
    opens = np.ones(len(order), bool)
    opens[same] = False
    sets = np.cumsum(opens)
    alone = opens & np.r_[opens[1:], True][: len(order)]
    order, sets = order[~alone], sets[~alone]

    # A string starts up to BLOCK - 1 bytes before its first full block; the bytes it has
    # there and after its last full block are BLOCK together, and make one number.
    n_strings = np.maximum(sizes - LENGTH + 1, 0)
    flat = np.cumsum(n_strings) - n_strings
    found = np.zeros(n_strings.sum(), bool)
    of = owner[order]
    offset = (order - firsts[of]) * BLOCK - fronts[of]
    for before in range(BLOCK):
        fits = np.flatnonzero((offset >= before) & (offset - before < n_strings[of]))
        after_bits = np.uint64((1 << 8 * (BLOCK - before)) - 1)
        rest = words[order[fits] - 1] & ~after_bits | words[order[fits] + full] & after_bits
        by_rest = np.lexsort((rest, sets[fits]))
        fits, rest = fits[by_rest], rest[by_rest]
        equal = np.flatnonzero((rest[1:] == rest[:-1]) & (sets[fits][1:] == sets[fits][:-1]))
        for twin in (fits[equal], fits[equal + 1]):
            found[flat[of[twin]] + offset[twin] - before] = True
    return np.split(found, flat[1:])


def _runs(marked: np.ndarray) -> list[dict[str, int]]:
    """The runs of true values, as start and end."""
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False])).reshape(-1, 2)
    return [{"start": start, "end": end} for start, end in edges.tolist()]


def _sort(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared strings of stretches (anchor, digest, copies, lead, text), which come ordered by anchor and digest."""

    def settle(rows: dict[tuple[int, int], tuple]) -> pa.RecordBatch:
        marked = shared_strings([text for *_, text in rows.values()], np.array([lead for _, lead, _ in rows.values()]))
        found = [
            (*key, _runs(strings)) for (key, (copies, *_)), strings in zip(rows.items(), marked) if copies == 1 and strings.any()
        ]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in (0, 1)]
        spans = pa.array([row[2] for row in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays([*columns, spans], ["anchor", "digest", "spans"])

    rows, size, last = {}, 0, None
    for batch in stream:
        for anchor, digest, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if anchor != last and size > SORTED:
                yield settle(rows)
                rows, size = {}, 0
            rows[anchor, digest] = row
            size += len(row[-1])
            last = anchor
    if rows:
        yield settle(rows)


def _strings(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, digest, anchor, at): a digest of each string of stretches (anchor, digest, copies, lead, text)."""
    for batch in stream:
        for anchor, digest, _, _, text in zip(*(column.to_pylist() for column in batch.columns)):
            hashes = [xxhash.xxh3_64_intdigest(text[at : at + LENGTH]) for at in range(len(text) - LENGTH + 1)]
            n = len(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array([digest] * n), pa.array([anchor] * n), pa.array(range(n))],
                ["string", "digest", "anchor", "at"],
            )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(doc, spans): where strings start that stand anywhere else too, from texts (doc_id, doc, text) in bytes.

    Texts without such strings have no row.  Texts of several rows with the same ``doc`` must be equal.
    """
    shared_dir(texts.sparkSession)
    cut = texts.where(F.length("text") >= LENGTH).select("doc", "text").mapInArrow(_cut, _STRETCH).checkpoint()
    place = F.min(F.struct("doc", "start", "n", "lead")).alias("place")
    distinct = cut.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), place)
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("sharing"), F.sum("copies").alias("places"))
    distinct = distinct.join(anchors.where("places > 1").drop("places"), "anchor").checkpoint()

    wanted = distinct.where("sharing > 1").select("anchor", "digest", "copies", "sharing", "place.*")
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct(*(c for c in wanted.columns if c != "doc"))).alias("parts"))

    def take(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "digest", "copies", "sharing", "lead"]
        for batch in stream:
            for text, parts in zip(batch.column("text"), batch.column("parts").to_pylist()):
                text = text.as_py()
                columns = {name: [part[name] for part in parts] for name in names}
                columns["text"] = [text[part["start"] : part["start"] + part["n"] + LENGTH - 1] for part in parts]
                yield pa.RecordBatch.from_pydict(columns)

    # With all columns of the texts, so that one shuffle of them serves this join and a later one by the caller.
    taken = texts.join(wanted, "doc").select("doc_id", "text", "parts")
    taken = taken.mapInArrow(take, "anchor long, digest long, copies long, sharing long, lead long, text binary")
    columns = ["anchor", "digest", "copies", "lead", "text"]
    sorted_here = taken.where(F.col("sharing") <= MOST_STRETCHES).select(columns)
    found = sorted_here.repartition("anchor").sortWithinPartitions("anchor", "digest").mapInArrow(_sort, _FOUND)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("place.n").alias("end")))
    found = found.union(distinct.where("copies > 1").select("anchor", "digest", whole))
    if distinct.where(F.col("sharing") > MOST_STRETCHES).limit(1).count():
        strings = taken.where(F.col("sharing") > MOST_STRETCHES).select(columns).mapInArrow(
            _strings, "string long, digest long, anchor long, at long"
        )
        twice = strings.groupBy("string").agg(F.count_distinct("digest").alias("n")).where("n > 1")
        start = F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
        common = strings.join(twice, "string").groupBy("anchor", "digest").agg(F.collect_set(start).alias("spans"))
        found = found.union(common)
    moved = F.transform("spans", lambda span: F.struct((span["start"] + F.col("start")).alias("start"), (span["end"] + F.col("start")).alias("end")))
    hits = cut.join(found, ["anchor", "digest"]).select("doc", moved.alias("spans"))
    return hits.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) per row of ``docs``.

    ``removed`` lists the byte spans (start, end) covered by strings of LENGTH
    bytes that start at another place too, and ``kept`` is the rest of the
    text's UTF-8 bytes.  All repeated strings go, the first ones as well, and
    so do equal texts of that length, also in rows that share a doc_id.  A null
    text is empty; texts shorter than LENGTH stay whole.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"), F.lit(b"\n"), text)
    texts = docs.select("doc_id", F.unhex(F.md5(named)).alias("doc"), text.alias("text")).where("doc IS NOT NULL")
    spans = repeated_strings(texts)

    def remove(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, runs, rest, at = text.as_py(), [], [], 0
                for start, end in sorted((span["start"], span["end"] + LENGTH - 1) for span in spans.as_py() or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for run in runs:
                    rest.append(text[at : run["start"]])
                    at = run["end"]
                removed.append(runs)
                kept.append(b"".join([*rest, text[at:]]))
            sizes = pa.array([len(text.as_py()) for text in batch.column(1)], pa.int64())
            runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, runs, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )

    joined = texts.join(spans, "doc", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it stands elsewhere too, and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
