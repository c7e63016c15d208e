"""Record boundary detection and parsing for individual splits of a CSV file.

Each split is read as LF-delimited lines with any CR preserved. A quote is special only at the start of a field, so the
only state needed to parse a line is whether it begins inside a quoted field.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

SPLIT_SUMMARY_SCHEMA = "file string, offset bigint, header binary, from_outside boolean, from_inside boolean, closes boolean"
BOUNDARY_STRUCT = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "origin": pa.int64(),
        "layout": pa.int32(),
        "text": pa.binary(),
    }
)
SOURCE_STRUCT = pa.struct(
    {"file": pa.string(), "text": pa.binary(), "fits": pa.bool_()}
)

# Field values treated as null, whether or not they are quoted.
NullTokens = Sequence[str]

_QUOTED_TEXT = r'(?:[^"]|"")*'
_UP_TO_DELIMITER = r'(?:[^",\r][^,\r]*)?[,\r]'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_UP_TO_DELIMITER})*"'
_UNCLOSED_FROM_UNQUOTED = rf"^{_UP_TO_OPENING_QUOTE}{_QUOTED_TEXT}$"
_UNCLOSED_FROM_QUOTED = (
    rf'^(?:{_QUOTED_TEXT}"{_UP_TO_DELIMITER}{_UP_TO_OPENING_QUOTE})?{_QUOTED_TEXT}$'
)
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}")?[^,\r]*'
_RECORD_PATTERN = rf"(?=[^\r]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*".encode()
_HEADER_AND_REST_PATTERN = rf"\r*({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*)(.*)".encode()


def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside quotes, for both initial states: outside and inside quotes.

    ``closes`` is true if a record continued from an earlier split ends in this one. The first split of each file also
    reports the ``header``.
    """
    for split, chunks in _group_by_split(batches):
        from_outside = False
        from_inside = True
        closes = False
        assembler = _RecordAssembler(inside=False)
        header = None
        for lines in chunks:
            if split["offset"] == 0 and header is None:
                header, _ = _extract_header(assembler.completed_by(lines))
            transitions = _quote_transitions(lines)
            states = _resolve_quote_states(*transitions, from_inside)
            from_outside = bool(_resolve_quote_states(*transitions, from_outside)[-1])
            from_inside = bool(states[-1])
            closes = closes or not states.all()
        end_states = {
            "from_outside": [from_outside],
            "from_inside": [from_inside],
            "closes": [closes],
        }
        split_key = {"file": [split["file"]], "offset": [split["offset"]]}
        yield pa.record_batch(
            {**split_key, "header": pa.array([header], pa.binary()), **end_states}
        )


def parse_splits(
    batches: Iterable[pa.RecordBatch],
    layouts: Mapping[bytes, Sequence[str]],
    schema: pa.Schema,
    missing: NullTokens = (),
) -> Iterator[pa.RecordBatch]:
    """Parse the records within each split, and emit fragments of cross-split records as rows with only ``edge`` set.

    ``layouts`` maps each header to its columns in ``schema``. Every split but the first of a file carries its
    ``layout`` index, whether it starts ``inside`` quotes, and ``origin``, the offset of the split where the continued
    record began.
    """
    headers = list(layouts)

    def make_fragment(split: dict, origin: int, text: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"edge": {**split, "origin": origin, "text": text}}], schema
        )

    for split, chunks in _group_by_split(batches):
        is_continuation = bool(split["inside"])
        assembler = _RecordAssembler(is_continuation)
        for records in filter(len, map(assembler.completed_by, chunks)):
            if is_continuation:
                yield make_fragment(split, split["origin"], records[0].as_py())
                is_continuation, records = False, records[1:]
            elif split["layout"] is None:
                header, records = _extract_header(records)
                split["layout"] = headers.index(header)
            yield from _parse_records(
                records,
                layouts[headers[split["layout"]]],
                schema,
                split["file"],
                missing,
            )
        if assembler.unfinished:
            yield make_fragment(
                split,
                split["origin"] if is_continuation else split["offset"],
                assembler.rest(),
            )


def parse_stitched(
    batches: Iterable[pa.RecordBatch],
    layouts: Mapping[bytes, Sequence[str]],
    schema: pa.Schema,
    missing: NullTokens = (),
) -> Iterator[pa.RecordBatch]:
    """Parse reassembled records. Each input row holds a record's ``text``, its ``file`` and its ``layout`` index."""
    columns_by_layout = list(layouts.values())
    for batch in batches:
        for i, (file, layout) in enumerate(
            zip(batch["file"].to_pylist(), batch["layout"].to_pylist())
        ):
            yield from _parse_records(
                batch["text"].slice(i, 1),
                columns_by_layout[layout],
                schema,
                file,
                missing,
            )


class _RecordAssembler:
    """Assembles lines into records, buffering the trailing record until its quotes are closed."""

    def __init__(self, inside: bool):
        self._inside, self.unfinished = inside, []

    def completed_by(self, lines: pa.Array) -> pa.Array:
        """Consume the lines and return the non-blank records they complete."""
        states = _resolve_quote_states(*_quote_transitions(lines), self._inside)
        end_offsets, self._inside = np.flatnonzero(~states) + 1, states[-1]
        if not len(end_offsets):
            self.unfinished.append(lines)
            return lines[:0]
        all_lines = pa.concat_arrays([*self.unfinished, lines])
        self.unfinished = [lines[end_offsets[-1] :]] if self._inside else []
        records = _join_lines(all_lines, end_offsets + len(all_lines) - len(lines))
        return records.filter(pc.invert(pc.match_substring_regex(records, r"^\r*$")))

    def rest(self) -> bytes:
        return b"\n".join(
            line for lines in self.unfinished for line in lines.to_pylist()
        )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each split's constant metadata columns together with non-empty chunks of its ``line`` column."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "offset")
            ]
            starts = (
                np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
            )
            for start, stop in pairwise([0, *starts, len(batch)]):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:stop]

    for split, group in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield dict(split), (lines for _, lines in group)


def _extract_header(records: pa.Array) -> tuple[bytes | None, pa.Array]:
    """Return the header and remaining records. CR-delimited records share an element, so the first may be split."""
    if not len(records):
        return None, records
    header, rest = re.fullmatch(
        _HEADER_AND_REST_PATTERN, records[0].as_py(), re.DOTALL
    ).groups()
    return header, pa.concat_arrays([pa.array([rest], records.type), records[1:]])


def _quote_transitions(lines: pa.Array) -> list[np.ndarray]:
    """Return two masks of the lines that end inside quotes: one assuming they start outside quotes, one inside."""
    patterns = _UNCLOSED_FROM_UNQUOTED, _UNCLOSED_FROM_QUOTED
    return [
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in patterns
    ]


def _resolve_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, inside: bool
) -> np.ndarray:
    """Return the quote state after each line: the state at the last reset, XOR the parity of the toggles since."""
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(1, len(toggle_parity) + 1), 0)
    )
    return np.append(inside, from_outside ^ toggle_parity)[last_reset] ^ toggle_parity


def _join_lines(lines: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(np.append(0, end_offsets), lines),
        pa.scalar(b"\n", lines.type),
    )


def _parse_records(
    records: pa.Array,
    columns: Sequence[str],
    schema: pa.Schema,
    file: str,
    missing: NullTokens,
) -> Iterator[pa.RecordBatch]:
    """Parse records into ``schema``. A wrong field count raises unless the schema has a ``source`` to flag it in."""
    if "source" not in schema.names:
        yield from _align_to_schema(
            _parse_fields(records, columns, file, missing), schema
        )
        return

    def build_source(raw_records: pa.Array, is_valid: bool) -> pa.Array:
        arrays = (
            pa.repeat(file, len(raw_records)),
            raw_records.cast(pa.binary()),
            pa.repeat(is_valid, len(raw_records)),
        )
        return pa.StructArray.from_arrays(arrays, fields=list(SOURCE_STRUCT))

    records = _split_records(records)
    valid_mask = pc.equal(
        pc.count_substring(_mask_quoted_text(records), ","), len(columns) - 1
    )
    valid = records.filter(valid_mask)
    malformed = records.filter(pc.invert(valid_mask))
    yield from _align_to_schema(
        _parse_fields(valid, columns, file, missing).append_column(
            "source", build_source(valid, True)
        ),
        schema,
    )
    yield from _align_to_schema(
        pa.table({"source": build_source(malformed, False)}), schema
    )


def _split_records(records: pa.Array) -> pa.Array:
    """Split CR-delimited records into separate elements, strip trailing CRs and drop blank records."""
    if pc.any(pc.match_substring_regex(_mask_quoted_text(records), r"\r[^\r]")).as_py():
        records = pa.array(
            [
                record
                for entry in records.to_pylist()
                for record in re.findall(_RECORD_PATTERN, entry)
            ],
            records.type,
        )
    trimmed = pc.replace_substring_regex(records, r"\r+$", "")
    return trimmed.filter(pc.greater(pc.binary_length(trimmed), 0))


def _mask_quoted_text(records: pa.Array) -> pa.Array:
    """Replace quoted text with a placeholder so that every remaining comma and CR is a delimiter."""
    return pc.replace_substring_regex(records, rf'(^|[,\r])"{_QUOTED_TEXT}"', r"\1q")


def _parse_fields(
    records: pa.Array, columns: Sequence[str], file: str, missing: NullTokens
) -> pa.Table:
    # Prepend a blank line so the parser does not treat a U+FEFF in the first field as a byte order mark.
    text = b"\n" + _join_lines(records, [len(records)])[0].as_py() + b"\n"
    try:
        return csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(
                column_names=columns, use_threads=False, block_size=len(text) + 1
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(columns, pa.string()),
                check_utf8=False,
                null_values=list(missing),
                strings_can_be_null=True,
            ),
        )
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"A record in {file} does not fit its header. {error}"
        ) from None


def _align_to_schema(table: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield the table's batches aligned to ``schema``, filling missing columns with nulls."""
    for batch in filter(len, table.to_batches()):
        columns = dict(zip(table.column_names, batch.columns))
        arrays = [
            (
                columns[field.name]
                if field.name in columns
                else pa.nulls(len(batch), field.type)
            )
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
