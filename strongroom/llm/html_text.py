"""Extract visible text from HTML pages, preserving the layout."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strongroom.llm.html_layout import render
from strongroom.llm.html_tree import parse
from strongroom.llm.texts import blocks


def visible_text(html: str) -> str:
    """Return all visible text, with blank lines between blocks, list markers and aligned tables.

    Boilerplate is not removed. Visibility is determined by tag names, the ``hidden`` attribute,
    inline styles and embedded style sheets. External style sheets aren't fetched, and scripts
    aren't run. Non-breaking spaces are replaced with regular spaces.
    """
    return render(parse(html)).replace("\xa0", " ")


def extract_text(
    pages_df: DataFrame, *, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the visible ``text`` of each row's ``html``.

    Produces one output row per input row, without a shuffle. Null or empty HTML yields an empty
    string, malformed HTML is parsed as a browser would parse it, and invalid UTF-8 is replaced with
    U+FFFD. Any input ``text`` column is ignored, nulls in the ``keep`` columns are preserved, and
    empty input yields no rows.
    """
    keep = [name for name in keep if name != "text"]
    html_df = pages_df.select(*keep, F.col("html").cast("binary").alias("text"))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sources = (
                (html or b"").decode(errors="replace")
                for html in block["text"].to_pylist()
            )
            texts = pa.array(map(visible_text, sources), pa.string())
            yield block.set_column(len(keep), "text", texts)

    schema = StructType([*html_df.schema[:-1], StructField("text", StringType())])
    return html_df.mapInArrow(extract_partition, schema)
