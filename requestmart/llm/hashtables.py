"""Tables of 64-bit hashes that every worker can look up.

Spark tasks aggregate (hash, numbers) pairs in packed arrays, one shuffle
brings each range of hashes together, and each range is stored as sorted numpy
files in the shared folder. Workers memory-map the files they need, so a table
may be far larger than any machine's memory; nothing passes through the driver.

A range's file is written under a temporary name and then renamed. A task that
runs again after an executor was lost writes the same file again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart.llm.words import combine, distinct, return_memory
from requestmart.session import new_run_folder

PACKED = "bucket int, keys binary, runs binary, numbers binary"
# A task holds at most about this many pairs before it packs them.
HOLD = 1_000_000
# Pairs that one range of a table should receive.
RANGE_PAIRS = 1_000_000


def mounted_folder(spark: SparkSession, label: str) -> str:
    """A new folder in the shared checkpoint folder, as a path that workers can open.

    The folder must be mounted on all machines (NFS, Lustre, a FUSE mount, ...).
    """
    url = urlparse(new_run_folder(spark, label))
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped tables need a mounted spark.checkpoint.dir, not {url.scheme}://")
    return unquote(url.path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def ranges_for(pairs: float) -> int:
    """How many ranges keep each one's share of the pairs small."""
    return max(8, int(pairs / RANGE_PAIRS) + 1)


def merged(keys: np.ndarray, numbers: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and reduce the numbers (one row for each pair) of equal keys."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    head = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[head], how.reduceat(numbers[order], head, axis=0)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range a key falls in; ranges follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _near_order(keys: np.ndarray) -> np.ndarray:
    """The places of keys, sorted by the keys' upper bits; places take the lower ones, since sorting values is fastest."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values, all first bytes first: the bytes that hardly vary then compress to nothing."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: pa.Scalar, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack(keys: np.ndarray, numbers: np.ndarray, where: np.ndarray) -> pa.RecordBatch:
    """One row for each range, from pairs that are sorted by their range; equal neighbouring keys are stored once."""
    own, begin = np.unique(where, return_index=True)
    rows = []
    for low, high in zip(begin, [*begin[1:], len(keys)]):
        part = keys[low:high]
        head = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        rows.append((_planes(part[head]), _planes(np.diff(head, append=len(part))), _planes(numbers[low:high].T.ravel())))
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                      names=["bucket", "keys", "runs", "numbers"])


def gathered(pairs: Iterable[tuple[np.ndarray, np.ndarray]], hold: int = HOLD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in larger portions."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for keys, numbers in pairs:
        if len(keys):
            held.append((keys, numbers))
        if sum(len(k) for k, _ in held) >= hold:
            yield _joined(held)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a list in two arrays; empties the list, so that memory holds them once."""
    out = np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held])
    held.clear()
    return out


def packed(pairs: Iterable[tuple[np.ndarray, np.ndarray]], ranges: int, how: np.ufunc) -> Iterator[pa.RecordBatch]:
    """Merge pairs inside the task and hand them out as one row for each range."""
    def rows(keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        keys, numbers = merged(keys, numbers, how)
        return pack(keys, numbers, range_of(keys, ranges))

    # Nothing of a portion is kept while the next one is gathered.
    return (rows(*portion) for portion in gathered(pairs))


def unpacked(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of packed rows, one below the other."""
    return_memory()
    keys = [np.repeat(_values(k, np.uint64), _values(r, np.int64)) for k, r in zip(table["keys"], table["runs"])]
    numbers = [_values(x, np.int64).reshape(width, -1).T for x in table["numbers"]]
    return np.concatenate(keys), np.concatenate(numbers)


def save(path: str, array: np.ndarray) -> None:
    """Write a numpy file so that readers see all of it or nothing."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


def narrow(column: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    if not len(column):
        return column
    return column.astype(np.promote_types(np.min_scalar_type(column.min()), np.min_scalar_type(column.max())))


class HashTable:
    """Rows of whole numbers by 64-bit key, memory-mapped range by range when first used."""

    def __init__(self, folder: str, ranges: int, width: int):
        self.folder, self.ranges, self.width = folder, ranges, width
        # Facts about what was stored: rows, the first numbers' sum, and how many of these are 1, 2, 3, 4, and over 2.
        self.entries, self.total, self.seen = 0, 0, [0] * 5
        self._open: dict[int, list[np.ndarray] | None] = {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def write_range(self, bucket: int, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Store a range's sorted keys; the keys' file comes last and marks the range as complete."""
        if not len(keys):
            return
        os.makedirs(self.folder, exist_ok=True)
        for i in range(self.width):
            save(f"{self.folder}/{bucket}.{i}.npy", narrow(numbers[:, i]))
        save(f"{self.folder}/{bucket}.keys.npy", keys)

    def _columns(self, bucket: int) -> list[np.ndarray] | None:
        if bucket not in self._open:
            path = f"{self.folder}/{bucket}.keys.npy"
            names = [path, *(f"{self.folder}/{bucket}.{i}.npy" for i in range(self.width))]
            self._open[bucket] = [np.load(n, mmap_mode="r").view(np.ndarray) for n in names] if os.path.exists(path) else None
        return self._open[bucket]

    def find(self, keys: np.ndarray, ignore: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For each key: whether the table has it, and its numbers (zeros if not).

        Of keys whose lowest ``ignore`` bits are zero, only the others must agree.
        """
        found = np.zeros(len(keys), dtype=bool)
        numbers = np.zeros((len(keys), self.width), dtype=np.int64)
        order = _near_order(keys)
        ordered = keys[order]
        own, begin = np.unique(range_of(ordered, self.ranges), return_index=True)
        for bucket, low, high in zip(own.tolist(), begin, [*begin[1:], len(keys)]):
            columns = self._columns(bucket)
            if columns is None:
                continue
            at = np.minimum(np.searchsorted(columns[0], ordered[low:high]), len(columns[0]) - 1)
            hit = columns[0][at] >> np.uint64(ignore) == ordered[low:high] >> np.uint64(ignore)
            rows = order[low:high][hit]
            found[rows] = True
            for i in range(self.width):
                numbers[rows, i] = columns[i + 1][at[hit]]
        return found, numbers


class TightTable:
    """Rows of whole numbers by hash, in seven or eight bytes each; for very many rows with few different numbers.

    The caller names the range of each key. Inside it, keys are told apart by
    their lowest 48 bits. Different rows of numbers are stored once a range.
    """

    def __init__(self, folder: str, ranges: int, width: int):
        self.folder, self.ranges, self.width = folder, ranges, width
        self.entries = 0
        self._open: dict[int, list[np.ndarray] | None] = {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def write_range(self, bucket: int, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Store a range's different keys; the keys' file comes last and marks the range as complete."""
        if not len(keys):
            return
        os.makedirs(self.folder, exist_ok=True)
        order = np.argsort(keys << np.uint64(16))
        row = numbers[:, 0].astype(np.uint64)
        for i in range(1, self.width):
            row = combine(row, numbers[:, i].astype(np.uint64))
        different, kind = distinct(row)
        first = np.empty(len(different), np.int64)
        first[kind] = np.arange(len(kind))
        save(f"{self.folder}/{bucket}.numbers.npy", numbers[first])
        save(f"{self.folder}/{bucket}.kinds.npy", narrow(kind[order]))
        save(f"{self.folder}/{bucket}.low.npy", keys[order].astype(np.uint16))
        save(f"{self.folder}/{bucket}.keys.npy", (keys[order] >> np.uint64(16)).astype(np.uint32))

    def _columns(self, bucket: int) -> list[np.ndarray] | None:
        if bucket not in self._open:
            names = [f"{self.folder}/{bucket}.{n}.npy" for n in ("keys", "low", "kinds", "numbers")]
            self._open[bucket] = [np.load(n, mmap_mode="r").view(np.ndarray) for n in names] if os.path.exists(names[0]) else None
        return self._open[bucket]

    def find(self, keys: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key and its range: whether the table has it, and its numbers (zeros if not)."""
        order = _near_order(where.astype(np.uint64) << np.uint64(48) | keys & np.uint64((1 << 48) - 1))
        keys, where = keys[order], where[order]
        high, rest = (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)
        found = np.zeros(len(keys), dtype=bool)
        numbers = np.zeros((len(keys), self.width), dtype=np.int64)
        begin = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1]))) if len(keys) else []
        for start, stop in zip(begin, [*begin[1:], len(keys)]):
            columns = self._columns(int(where[start]))
            if columns is None:
                continue
            stored, low, kinds, rows = columns
            want = high[start:stop]
            at = np.minimum(np.searchsorted(stored, want), len(stored) - 1)
            same = stored[at] == want
            hit = same & (low[at] == rest[start:stop])
            again = np.flatnonzero(same & ~hit)
            while len(again):  # few keys share their upper bits, so this ends after a step or two
                at[again] += 1
                again = again[at[again] < len(stored)]
                again = again[stored[at[again]] == want[again]]
                hit[again] = low[at[again]] == rest[start:stop][again]
                again = again[~hit[again]]
            found[start:stop] = hit
            kind, part = kinds[at[hit]], numbers[start:stop]
            for i in range(self.width):
                part[hit, i] = rows[:, i][kind]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return found[back], numbers[back]


def squeezed(values: np.ndarray) -> bytes:
    """Compress 64-bit values; sorted or small ones take little."""
    return pa.compress(_planes(values), "zstd", asbytes=True)


def unsqueezed(data: pa.Scalar) -> np.ndarray:
    """The values of ``squeezed`` as signed numbers."""
    planes = pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), "zstd").read()
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def build(rows: DataFrame, folder: str, ranges: int, width: int, how: np.ufunc,
          keep: Callable[[np.ndarray], np.ndarray] | None = None,
          extend: Callable[[int, np.ndarray], np.ndarray] | None = None,
          unpack: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]] = unpacked) -> HashTable:
    """Merge packed rows over the whole input and store them.

    ``keep`` says which rows of numbers stay; ``extend`` makes one more column
    from a range's number and its rows; ``unpack`` reads rows packed in another way.
    """
    table = HashTable(folder, ranges, width + (extend is not None))

    def store(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        keys, numbers = merged(*unpack(group, width), how)
        if keep is not None:
            stay = keep(numbers)
            keys, numbers = keys[stay], numbers[stay]
        if extend is not None:
            numbers = np.column_stack([numbers, extend(bucket, numbers)])
        table.write_range(bucket, keys, numbers)
        first = numbers[:, 0]
        facts = [len(keys), first.sum(), *((first == i).sum() for i in (1, 2, 3, 4)), (first > 2).sum()]
        return pa.table({f"c{i}": pa.array([int(x)], pa.int64()) for i, x in enumerate(facts)})

    names = [f"c{i}" for i in range(7)]
    written = rows.groupBy("bucket").applyInArrow(store, ", ".join(f"{n} long" for n in names))
    table.entries, table.total, *table.seen = written.agg(*(F.coalesce(F.sum(F.col(n).cast("decimal(38,0)")), F.lit(0)) for n in names)).first()
    table.entries, table.total, table.seen = int(table.entries), int(table.total), [int(x) for x in table.seen]
    return table
