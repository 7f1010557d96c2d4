"""NumPy views of Arrow columns, and vectorized operations on flattened ragged arrays.

Sequence ``i`` of a flattened array lies between ``offsets[i]`` and ``offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary column without nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large else "i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets; the inverse of :func:`list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_column(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build one list of ``(start, end)`` per row from spans sorted by row index."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_column(spans, np.searchsorted(rows, np.arange(n_rows + 1)))


def span_view(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, start and end; the inverse of :func:`span_column`."""
    flat, offsets = list_view(spans)
    return (
        offsets_to_row_indices(offsets),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of run starts."""
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return bounds[:-1], bounds[1:] - 1


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the spans in each row and merge overlapping or adjacent ones."""
    base = rows * (int(ends.max(initial=0)) + 1)
    order = np.argsort(base + starts, kind="stable")
    rows = rows[order]
    base = base[order]
    starts = starts[order]
    running_max_end = np.maximum.accumulate(base + ends[order])
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (base + starts)[1:] > running_max_end[:-1]
    first, last = run_bounds(is_run_start)
    return rows[first], starts[first], running_max_end[last] - base[first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _doubling_steps(width: int):
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values in log(width) passes."""
    hashes = values.astype(np.uint64, copy=False)
    multipliers = mix64(np.arange(1, 65, dtype=np.uint64)) | 3
    for step, multiplier in zip(_doubling_steps(width), multipliers):
        scaled = hashes[:-step] * multiplier
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in log(width) passes."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and flat start index of each sliding window within a sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ranges(offsets[:-1], counts)


def window_strings(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view of each sliding window as a byte string, for comparison or sorting."""
    size = values.itemsize
    count = max(len(values) - width + 1, 0)
    return np.ndarray(
        count, f"S{width * size}", np.ascontiguousarray(values), strides=(size,)
    )


def window_ids(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the windows at ``starts`` as zero-based, collision-free ids."""
    windows = window_strings(values, width)[starts]
    column = binary_column(
        windows.view(np.uint8), np.arange(len(starts) + 1) * windows.itemsize
    )
    return column.dictionary_encode().indices.to_numpy()
