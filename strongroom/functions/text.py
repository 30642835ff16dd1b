"""Text normalization for Unicode form, case and spacing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_nfc(col_name: str) -> Column:
    """Normalize to Unicode NFC with Spark's bundled ICU, skipping ASCII (already NFC)."""
    nfc_sql = f"reflect('com.ibm.icu.text.Normalizer', 'compose', `{col_name}`, false)"
    return F.expr(
        f"if(octet_length(`{col_name}`) > length(`{col_name}`), {nfc_sql}, `{col_name}`)"
    )


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def normalize_text(col_name: str) -> Column:
    """Normalize to NFC, lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(lower_and_trim(normalize_nfc(col_name)), " {2,}", " ")
