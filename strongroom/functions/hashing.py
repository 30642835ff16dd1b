"""Hash keys and hash diffs. Strings are hashed as is, without trimming or case folding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the values of a hashed key or payload.
SEPARATOR = "~"


@dataclass(frozen=True)
class HashScheme:
    """Algorithm and escaping rules for computing hash keys.

    ``digest`` is a SQL template that hashes the expression in ``{}`` to lowercase hex, and ``bits``
    is the hash size. ``escapes`` controls whether the separator is escaped; without escaping, the
    keys ``('a~b', 'c')`` and ``('a', 'b~c')`` collide.
    """

    digest: str
    bits: int
    escapes: bool

    def key_hex(self, columns: Sequence[str]) -> Column:
        """Hash a business key to hex; null if any part is null. Dates use ``yyyy-MM-dd``."""
        return F.expr(self.key_sql(columns))

    def key_sql(self, columns: Sequence[str]) -> str:
        """Build the SQL expression for ``key_hex``."""
        exprs = [
            _escaped(_cast_string_sql(name)) if self.escapes else _cast_string_sql(name)
            for name in columns
        ]
        return self.joined_sql(exprs)

    def joined_sql(self, exprs: Sequence[str]) -> str:
        """Build SQL that concatenates the expressions with the separator and hashes them to hex."""
        return self.digest.format(_concat_sql(exprs))

    def link_hex(self, hub_hex_columns: Sequence[str]) -> Column:
        """Compute a link's hex hash key from the lowercase hex hash keys of its hubs."""
        return F.expr(self.joined_sql([f"`{name}`" for name in hub_hex_columns]))

    def listed_key_hex(self, array_col: str) -> Column:
        """Compute ``key_hex`` from a string array; null if it is empty or contains a null."""
        parts_sql = (
            f"transform(`{array_col}`, v -> {_escaped('v')})"
            if self.escapes
            else f"`{array_col}`"
        )
        is_complete = F.expr(
            f"array_size(`{array_col}`) > 0 AND forall(`{array_col}`, v -> v IS NOT NULL)"
        )
        return F.when(
            is_complete,
            F.expr(self.digest.format(f"array_join({parts_sql}, '{SEPARATOR}')")),
        )


MD5 = HashScheme("md5({})", bits=128, escapes=False)
SHA256 = HashScheme("sha2({}, 256)", bits=256, escapes=True)
SCHEMES_BY_BITS = {scheme.bits: scheme for scheme in (MD5, SHA256)}


def concat_business_key(columns: Sequence[str]) -> Column:
    """Concatenate business key columns with the separator; null if any part is null."""
    return F.expr(_concat_sql([_cast_string_sql(name) for name in columns]))


def payload_hash_hex(payload_columns: Sequence[str]) -> Column:
    """Compute a payload's hex MD5, with nulls as empty strings and decimals at full scale."""
    exprs = [f"coalesce({_cast_string_sql(name)}, '')" for name in payload_columns]
    return F.expr(f"md5({_concat_sql(exprs)})")


def hash_diff(payload_columns: Sequence[str]) -> Column:
    """Return ``payload_hash_hex`` in the binary form stored in satellites."""
    return F.unhex(payload_hash_hex(payload_columns))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a fast, null-safe 64-bit row hash that treats null as a distinct value."""
    return F.expr(_row_hash_sql(columns, seed))


def set_fingerprint(columns: Sequence[str], over: str = "") -> Column:
    """Aggregate rows into an order-independent 128-bit fingerprint. Rows must be distinct.

    Partial aggregation runs before the shuffle, so sets of any size can be compared without
    collecting them. Pass a SQL ``over`` clause to use this as a window function.
    """
    low, high = (f"bit_xor({_row_hash_sql(columns, seed)}) {over}" for seed in (1, 2))
    return F.expr(f"struct({low} AS low, {high} AS high)")


def multiset_fingerprint(columns: Sequence[str]) -> Column:
    """Compute a fingerprint like ``set_fingerprint``, but allow and count duplicate rows."""
    low, high = (
        f"sum(CAST({_row_hash_sql(columns, seed)} AS DECIMAL(20, 0)))"
        for seed in (1, 2)
    )
    return F.expr(f"struct({low} AS low, {high} AS high)")


def _row_hash_sql(columns: Sequence[str], seed: int) -> str:
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the IS NULL flags.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return f"xxhash64({seed}, {hash_args})"


def _cast_string_sql(col_name: str) -> str:
    return f"CAST(`{col_name}` AS STRING)"


def _escaped(expr: str) -> str:
    return f"replace(replace({expr}, r'\\', r'\\\\'), '{SEPARATOR}', r'\\{SEPARATOR}')"


def _concat_sql(exprs: Sequence[str]) -> str:
    return f" || '{SEPARATOR}' || ".join(exprs)
