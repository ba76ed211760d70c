"""Executor-side ZIP extraction. This module is shipped with the tasks and has no scorebox imports."""

import io
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
_BATCH_MEMBERS = 32
_KEPT_BYTES = 64 << 20


def open_verified_zip(
    content: bytes | None, ending: str
) -> tuple[zipfile.ZipFile, dict[int, bytes]] | None:
    """Open a ZIP archive, or return None if its directory or any member is unreadable or fails its checksum.

    Also return a size-limited cache of members with the suffix `ending`, keyed by position, to avoid decompressing twice.
    """
    member_cache, bytes_left = {}, _KEPT_BYTES
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for member_no, entry in enumerate(archive.infolist(), 1):
            with archive.open(entry) as member:
                if entry.filename.endswith(ending) and entry.file_size <= bytes_left:
                    member_cache[member_no], bytes_left = (
                        member.read(),
                        bytes_left - entry.file_size,
                    )
                while member.read(_CHUNK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # Each codec raises its own exceptions on corrupt data. A broad catch is safe as only the given bytes are read.
        return None
    return archive, member_cache


def unzip_batches(
    batches: Iterable[pa.RecordBatch], ending: str
) -> Iterator[pa.RecordBatch]:
    """Explode `zip_bytes` into `member_no`, `member_name` and `content` rows, yielding batches of bounded size.

    Each output batch is copied several times, and a worker retains its peak memory allocation. Batches are therefore
    limited to a few documents of typical size, regardless of how many archives the task processes.
    """
    for batch in batches:
        passthrough = batch.drop_columns(["zip_bytes"])
        buffer, buffer_bytes = [], 0
        for member in _iter_members(batch["zip_bytes"], ending):
            buffer.append(member)
            buffer_bytes += len(member[-1] or b"")
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_MEMBERS:
                yield _to_record_batch(passthrough, buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(passthrough, buffer)


def _iter_members(archives: pa.Array, ending: str) -> Iterator[tuple]:
    for row_index, content in enumerate(archives):
        verified = open_verified_zip(content.as_py(), ending)
        if verified is None:
            continue
        archive, member_cache = verified
        matching_entries = [
            (no, entry)
            for no, entry in enumerate(archive.infolist(), 1)
            if entry.filename.endswith(ending)
        ]
        for member_no, entry in matching_entries:
            yield row_index, member_no, entry.filename, member_cache.pop(
                member_no, None
            ) or archive.read(entry)
        if not matching_entries:
            yield row_index, None, None, None


def _to_record_batch(
    passthrough: pa.RecordBatch, members: list[tuple]
) -> pa.RecordBatch:
    row_indices, member_numbers, names, contents = zip(*members)
    return (
        passthrough.take(pa.array(row_indices))
        .append_column("member_no", pa.array(member_numbers, pa.int32()))
        .append_column("member_name", pa.array(names, pa.string()))
        .append_column("content", pa.array(contents, pa.binary()))
    )
