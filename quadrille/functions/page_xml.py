"""Extract the title and text from single-line XML fragments.

Spark's XPath functions fail the job on a malformed line and reparse the line for every field, so this
module parses each line once with the standard library's parser, in Arrow batches. This is also several times
faster than validating and parsing simple lines with regular expressions in the JVM.
"""

import sys
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_page_fields(line: Column | str) -> Column:
    """Parse a line into a struct of ``well_formed``, ``title`` and ``body``, with nulls for missing elements."""
    return F.arrow_udf(_parse_batch, "well_formed boolean, title string, body string")(
        line
    )


def extract_title_and_text(fragment: bytes) -> dict[str, str] | None:
    """Return the decoded content of the first ``title`` and ``text`` elements at any depth, or None if malformed."""
    chunks: list[str] = []
    contents: dict[str, str] = {}
    offset_stack: list[int | None] = []

    def handle_start_element(name: str, _attributes: dict[str, str]) -> None:
        should_capture = name in ("title", "text") and name not in contents
        if should_capture:
            contents[name] = ""
        offset_stack.append(len(chunks) if should_capture else None)

    def handle_end_element(name: str) -> None:
        if (start_offset := offset_stack.pop()) is not None:
            contents[name] = "".join(chunks[start_offset:])

    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = handle_end_element
    parser.CharacterDataHandler = chunks.append
    try:
        parser.Parse(b"<line>" + fragment + b"</line>", True)
    except expat.ExpatError:
        return None
    return contents


def _parse_batch(lines: pa.Array) -> pa.Array:
    pages = [
        extract_title_and_text(line or b"")
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]
    fields = [
        pa.array([page is not None for page in pages], pa.bool_()),
        pa.array([page.get("title") if page else None for page in pages], pa.string()),
        pa.array([page.get("text") if page else None for page in pages], pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, names=["well_formed", "title", "body"])
