"""Array helpers that operators on whole texts share: bounded slabs of characters and word hashes."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLAB = 1 << 19
ROWS_PER_BATCH = 1000


_SHIPPED: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Make Python workers ready for whole texts.

    Sends them this package, for clusters where it is not installed, and lowers the rows per Arrow
    batch, so that a batch of very long texts fits a worker.
    """
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parent.parent
        archive = Path(tempfile.mkdtemp(prefix="logcube-code-"), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))
        _SHIPPED.add(context.applicationId)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if now <= 0 or now > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def slabs(texts: Sequence[str | None], limit: int = SLAB) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in runs of about ``limit`` characters: row numbers and pieces.

    A longer text is cut after a space, so no word is split; a null gives an empty piece.
    """
    rows: list[int] = []
    pieces: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        start = 0
        while True:
            end = len(text)
            if end - start > limit:
                end = text.rfind(" ", start, start + limit) + 1 or text.find(" ", start + limit) + 1 or end
            rows.append(row)
            pieces.append(text[start:end])
            size += end - start
            if size >= limit:
                yield rows, pieces
                rows, pieces, size = [], [], 0
            if end == len(text):
                break
            start = end
    if rows:
        yield rows, pieces


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


_LETTERS: list[np.ndarray] = []


def letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters, in any script."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0][codes]
