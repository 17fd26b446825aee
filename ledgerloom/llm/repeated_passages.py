"""Remove byte strings that already occur in a document with a smaller id.

A suffix array over the corpus would hold one entry per byte.  Only strings that
occur twice matter, so the text is first cut at content-defined anchors: of every
window of ``length`` bytes, the position whose following bytes hash lowest.  Equal
windows have equal anchors, hence

1. anchors that occur in one document only are set aside, with all their windows;
2. the stretch of text behind each remaining anchor goes to the task of its hash, where
   equal stretches are one entry;
3. that task sorts the suffixes of its stretches and marks the windows that a
   smaller id also holds.

Sorting is deep-shallow: multikey quicksort on eight-byte symbols to a shallow
depth, then a blind trie for the groups that still share a long prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import releasing
from .words import mix, text_chunks

ANCHOR_BYTES = 24  # bytes hashed at each position; read as three eight-byte numbers
BLOCK_BYTES = 4 << 20  # text that one task holds at a time
SHALLOW_BYTES = 24

_LOW = np.uint64(0xFFFFFFFF)
_SENT = np.uint64(2**48 - 1)  # part of an anchor's hash that is compared; a chance match only sends more text


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                             whole_characters: bool = False) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte is removed that lies in a string of ``length`` bytes which also starts in
    a document with a smaller id.  ``n_spans`` counts maximal removed runs, ``kept`` holds
    the other bytes joined.  With ``whole_characters`` a character is removed only
    if all its bytes are, so that ``kept`` is valid UTF-8.

    Null texts count as empty.  Texts shorter than ``length`` are kept.  Rows with a null id
    are kept whole and compared with nothing.  Rows that repeat an id with the same
    text are treated alike; different texts must not share an id.
    """
    if length < ANCHOR_BYTES + 8:
        raise ValueError(f"length must be at least {ANCHOR_BYTES + 8} bytes")
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    n = (text.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block")
    blocks = text.select("doc_id", "data", block).groupBy("block")

    anchors = blocks.applyInPandas(releasing(_anchor_hashes(length, n)), "block long, bucket long, hashes binary, repeated binary")
    common = anchors.groupBy("bucket").applyInPandas(releasing(_common_hashes), "block long, hashes binary")
    pieces = blocks.cogroup(common.groupBy("block")).applyInPandas(
        releasing(_stretches(length, n)), "bucket long, packed binary")
    spans = pieces.groupBy("bucket").applyInPandas(releasing(_repeated_spans(length)), "doc_id long, start long, stop long")
    return blocks.cogroup(spans.select("doc_id", "start", "stop", block).groupBy("block")).applyInPandas(
        releasing(_without_spans(whole_characters)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text number, first and last window start, anchor hash.

    Positions count from the start of ``data``; every window within one text is in exactly one run.
    """
    offsets = offsets - offsets[0]
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    symbols = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    size = len(data) - ANCHOR_BYTES + 1
    hashes = symbols[:size] * np.uint64(0x9E3779B97F4A7C15)
    hashes += symbols[8 : size + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes += symbols[16 : size + 16] * np.uint64(0x165667B19E3779F9)
    hashes = mix(hashes)
    lowest = (hashes & ~_LOW) | np.arange(size, dtype=np.uint64)  # equal hashes: the first position
    span, width = 1, length - ANCHOR_BYTES + 1
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:n], lowest[width - span : width - span + n])
    inside = np.ones(n, bool)
    for end in offsets[1:-1]:
        inside[max(end - length + 1, 0) : end] = False
    windows = np.flatnonzero(inside)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    anchor = (lowest[windows] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    low, high = windows[first], windows[np.append(first[1:], len(windows)) - 1]
    return np.searchsorted(offsets, low, side="right") - 1, low, high, hashes[anchor[first]] & _SENT


def _runs(docs: pd.DataFrame, length: int) -> Iterator[tuple]:
    for row, _, data, offsets in text_chunks(pa.array(docs["data"], pa.large_binary())):
        text, low, high, hashes = anchored_runs(data, offsets, length)
        yield row, data, offsets - offsets[0], text, low, high, hashes


def _named(docs: pd.DataFrame) -> pd.DataFrame:
    return docs[docs["doc_id"].notna()]


def _by_place(hashes: np.ndarray) -> bytes:
    """Ascending hashes with their first bytes together, then their second ones: high bytes repeat and compress."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_places(parts: pd.Series) -> np.ndarray:
    """Hashes of all parts, one after the other."""
    columns = [np.frombuffer(part, np.uint8).reshape(8, -1) for part in parts]
    whole = np.concatenate(columns, axis=1) if columns else np.zeros((8, 0), np.uint8)
    return np.ascontiguousarray(whole.T).reshape(-1).view(np.uint64)


def _anchor_hashes(length: int, buckets: int):
    """Distinct anchor hashes of a block by bucket, and which of them several of its documents have."""

    def hashes_of(docs: pd.DataFrame) -> pd.DataFrame:
        block, docs = docs["block"].iloc[0], _named(docs)
        ids = docs["doc_id"].to_numpy(np.int64)
        found = [(h, ids[row + text]) for row, _, _, text, _, _, h in _runs(docs, length)]
        if not found:
            return pd.DataFrame({"block": [], "bucket": [], "hashes": [], "repeated": []})
        hashes, owner = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first) if len(first) else np.zeros(0, bool)
        hashes = hashes[first]
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        hashes, several, bucket = hashes[order], several[order], bucket[order]
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        return pd.DataFrame({"block": block, "bucket": bucket[cuts[:-1]],
                             "hashes": [_by_place(hashes[a:b]) for a, b in zip(cuts, cuts[1:])],
                             "repeated": [several[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    return hashes_of


def _common_hashes(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each block, those of its hashes that occur in more than one document."""
    hashes = _from_places(bucket["hashes"])
    several = np.frombuffer(b"".join(bucket["repeated"]), bool)
    _, number, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    known = uses > 1
    known[number[several]] = True
    keep, ends = known[number], np.cumsum([len(h) // 8 for h in bucket["hashes"]])
    parts = [_by_place(hashes[a:b][keep[a:b]]) for a, b in zip(np.append(0, ends[:-1]), ends)]
    out = pd.DataFrame({"block": bucket["block"].to_numpy(), "hashes": parts})
    return out[out["hashes"].str.len() > 0]


def _stretches(length: int, buckets: int):
    """Text behind each common anchor, once per block; later copies in the block are spans already."""

    def stretches(docs: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        docs = _named(docs)
        ids = docs["doc_id"].to_numpy(np.int64)
        known = np.sort(_from_places(common["hashes"]))
        columns: list[list] = [[], [], [], []]
        stretch: list[bytes] = []
        for row, data, offsets, text, low, high, hashes in _runs(docs, length) if len(known) else ():
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            keep = known[at] == hashes
            text, low, stop, hashes = text[keep], low[keep], high[keep] + length, hashes[keep]
            whole = data.tobytes()
            stretch += [whole[a:b] for a, b in zip(low.tolist(), stop.tolist())]
            for column, values in zip(columns, (hashes % np.uint64(buckets), ids[row + text], low - offsets[text], stop - offsets[text])):
                column.append(values.astype(np.int64))
        if not stretch:
            return pd.DataFrame({"bucket": [], "packed": []})
        bucket, doc, start, stop = (np.concatenate(c) for c in columns)
        _, later = _later_copies(stretch, doc)
        spans = _merged(doc[later], start[later], stop[later])
        spans["bucket"], spans["stretch"] = spans["doc_id"] % buckets, None
        first = np.flatnonzero(~later)
        rows = pd.concat([spans, pd.DataFrame({
            "bucket": bucket[first], "doc_id": doc[first], "start": start[first], "stop": stop[first],
            "stretch": [stretch[k] for k in first]})])
        packed = [(key, _packed(own)) for key, own in rows.groupby("bucket")]
        return pd.DataFrame(packed, columns=["bucket", "packed"])

    return stretches


def _packed(rows: pd.DataFrame) -> bytes:
    """Rows of one block and bucket as one compressed value: short strings alone hardly compress."""
    batch = pa.record_batch([pa.array(rows[c], pa.int64()) for c in ("doc_id", "start", "stop")]
                            + [pa.array(rows["stretch"], pa.large_binary())], ["doc_id", "start", "stop", "stretch"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _later_copies(stretch: list[bytes], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each distinct stretch, and whether a smaller document has the same one."""
    number = pa.array(stretch, pa.large_binary()).dictionary_encode().indices.to_numpy()
    smallest = np.full(number.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, doc)
    return number, doc > smallest[number]


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Union of spans per document."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if len(doc):
        group = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0)
        reach = np.maximum.accumulate(stop + group * (stop.max() + 1))  # later documents reach further
        new = np.ones(len(doc), bool)
        new[1:] = (start + group * (stop.max() + 1))[1:] > reach[:-1]
        first = np.flatnonzero(new)
        doc, start, stop = doc[first], start[first], np.maximum.reduceat(stop, first)
    return pd.DataFrame({"doc_id": doc, "start": start, "stop": stop})


def _repeated_spans(length: int):
    """Spans of the stretches of one bucket whose windows a smaller document also holds."""

    def spans(packed: pd.DataFrame) -> pd.DataFrame:
        rows = pa.concat_tables(pa.ipc.open_stream(p).read_all() for p in packed["packed"]).to_pandas()
        done, rows = rows[rows["stretch"].isna()], rows[rows["stretch"].notna()]
        doc, start, stop = (rows[c].to_numpy(np.int64) for c in ("doc_id", "start", "stop"))
        if not len(rows):
            return done[["doc_id", "start", "stop"]]
        stretch = rows["stretch"].tolist()
        number, later = _later_copies(stretch, doc)
        first = np.flatnonzero(~later)
        distinct, one = np.unique(number[first], return_index=True)
        entries = first[one]  # one occurrence of each distinct stretch, in its smallest document
        text = np.frombuffer(b"".join([stretch[k] for k in entries]) + bytes(8), np.uint8)
        sizes = (stop - start)[entries]
        windows = sizes - length + 1
        entry = np.repeat(np.arange(len(entries)), windows)
        place = np.arange(len(entry)) - (np.cumsum(windows) - windows)[entry]
        suffixes = (np.cumsum(sizes) - sizes)[entry] + place
        order, same = sort_suffixes(text, suffixes, length)
        owner = doc[entries][entry[order]]
        smallest = np.minimum.reduceat(owner, np.flatnonzero(np.diff(same, prepend=-1)))
        held = order[owner > smallest[same]]
        # Windows found for a distinct stretch hold for all its occurrences in that document.
        hits = pd.DataFrame({"number": distinct[entry[held]], "place": place[held]})
        places = pd.DataFrame({"number": number[first], "doc_id": doc[first], "start": start[first]}).merge(hits, on="number")
        from_place = places["start"].to_numpy() + places["place"].to_numpy()
        return _merged(*(np.concatenate(x) for x in (
            (done["doc_id"], doc[later], places["doc_id"]), (done["start"], start[later], from_place),
            (done["stop"], stop[later], from_place + length)))).astype("int64")

    return spans


def sort_suffixes(text: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes by their first ``length`` bytes, and the number of each one's group of equals.

    ``text`` must go on for eight bytes after the last suffix's ``length`` bytes.
    """
    order = np.arange(len(suffixes))
    group = np.zeros(len(suffixes), np.int64)
    symbols = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    for depth in range(0, min(SHALLOW_BYTES, length - 7), 8):  # multikey quicksort, one symbol a round
        tied = _tied(group)
        order, group = _refine(order, group, tied, symbols[suffixes[order[tied]] + depth].astype(np.uint64))
    depth = np.full(len(suffixes), min(SHALLOW_BYTES, length // 8 * 8))
    open_ = _tied(group)
    while len(open_):  # blind tries of all tied groups, a node of each per round
        heads = np.flatnonzero(np.diff(group[open_], prepend=-1))
        member = np.cumsum(np.diff(group[open_], prepend=-1) != 0) - 1
        at = suffixes[order[open_]] + depth[open_]
        left = length - depth[open_]
        agree = np.zeros(len(open_), np.int64)
        same = np.arange(len(open_))
        for k in range(int(left.max())):  # length of the prefix shared with the group's first suffix
            same = same[(left[same] > k)]
            same = same[text[at[same] + k] == text[at[heads[member[same]]] + k]]
            agree[same] += 1
        branch = np.minimum.reduceat(agree, heads)[member]
        depth[open_] += branch
        inner = depth[open_] < length  # otherwise the node is a leaf: its suffixes are equal
        open_, at = open_[inner], (at + branch)[inner]
        order, group = _refine(order, group, open_, text[at].astype(np.uint64))
        open_ = open_[np.isin(open_, _tied(group), assume_unique=True)]
    return order, np.cumsum(np.diff(group, prepend=group[:1]) != 0)


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose group has another member."""
    change = np.diff(group) != 0
    return np.flatnonzero(~(np.append(True, change) & np.append(change, True)))


def _refine(order: np.ndarray, group: np.ndarray, places: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the entries at ``places`` by key within their groups and split the groups by it."""
    by = np.lexsort((key, group[places]))
    order[places] = order[places][by]
    key = key[by]
    split = np.zeros(len(group), np.int64)
    same_group = np.diff(group[places], prepend=-1) == 0
    split[places] = same_group & (np.diff(key, prepend=key[:1]) != 0)
    return order, group + np.cumsum(split)


def _without_spans(whole_characters: bool):
    def cut(docs: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        merged = _merged(*(spans[c].to_numpy(np.int64) for c in ("doc_id", "start", "stop")))
        ids, first, many = np.unique(merged["doc_id"], return_index=True, return_counts=True)
        of = {i: (a, a + m) for i, a, m in zip(ids.tolist(), first.tolist(), many.tolist())}
        starts, stops = merged["start"].tolist(), merged["stop"].tolist()
        out = []
        for doc, data in zip(docs["doc_id"], docs["data"]):
            a, b = of.get(doc, (0, 0))
            kept, at, removed = [], 0, 0
            for start, stop in zip(starts[a:b], stops[a:b]):
                if whole_characters:
                    while start < stop and data[start] & 0xC0 == 0x80:
                        start += 1
                    while start < stop < len(data) and data[stop] & 0xC0 == 0x80:
                        stop -= 1
                kept.append(data[at:start])
                at, removed = stop, removed + stop - start
            kept.append(data[at:])
            out.append((doc, len(data), removed, b - a, b"".join(kept)))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return frame.astype({"doc_id": "Int64"})

    return cut
