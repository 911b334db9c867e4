"""Words of a text and caches of what is computed per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of anything but space and U+0009 to U+000D.

    ``bytes.split`` splits at exactly these six characters.
    """
    return text.split()


class PackedWords(dict):
    """Packed bytes for each word, computed when the word is first met.

    Texts repeat their words, so work per word is done once per worker. The
    cache empties itself once it holds ``limit`` words, which bounds memory
    and changes no result.
    """

    def __init__(self, pack: Callable[[bytes], bytes], limit: int = 500_000):
        super().__init__()
        self._pack, self._limit = pack, limit

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = self._pack(word)
        return value

    def join(self, found: Iterable[bytes]) -> bytes:
        """The packed values of these words, one after the other."""
        if len(self) > self._limit:
            self.clear()
        return b"".join(map(self.__getitem__, found))


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch in UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def map_batches(rows: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str, size: int = 2000) -> DataFrame:
    """Rows made from Arrow batches: ``convert`` returns columns by name.

    It gets at most ``size`` rows at a time, which bounds what it makes of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(convert(batch[at:at + size]))

    return rows.mapInArrow(run, schema)
