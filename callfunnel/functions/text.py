"""Text normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfunnel import params

# Unicode white space (tabs, non-breaking and ideographic spaces, line separators).
WHITE_SPACE = r"\p{IsWhite_Space}"
_INNER_SPACE = rf"[{WHITE_SPACE}]+"
# The same characters listed one by one: U+0009 to U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CHARS = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def normalize_key(c: Column, null_as: str | None = "NAN") -> Column:
    """Trim Unicode white space and upper-case; a null key becomes ``null_as``.

    Agent logins are typed by hand, so ``' ej01 '`` and ``'EJ01'`` are the same agent.
    """
    key = F.upper(strip_space(c))
    return key if null_as is None else F.coalesce(key, F.lit(null_as))


def normalize_label(c: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and upper-case (null stays null)."""
    return F.upper(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))


def canonical_campaign(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Map a free-text campaign label to its canonical name; unknown labels pass through."""
    aliases = params.CAMPAIGN_ALIASES if aliases is None else aliases
    label = normalize_label(c)
    pairs = [F.lit(x) for kv in aliases.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), label), label)


def sql_literal(value) -> str:
    """A Python int, float or string as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def in_values(column: str, values) -> Column:
    """``column IN (values)`` as one SQL expression (pushed to scans like ``isin``), built in a
    single call instead of one call per listed value."""
    return F.expr(f"`{column}` IN ({', '.join(sql_literal(v) for v in values)})")


def classify_product(product_id: str = "product_id",
                     campaigns: dict[str, tuple[int, ...]] | None = None) -> Column:
    """Campaign of a dialler product (column name ``product_id``), or null when the product
    belongs to no campaign."""
    campaigns = params.CAMPAIGN_PRODUCTS if campaigns is None else campaigns
    branches = " ".join(
        f"WHEN `{product_id}` IN ({', '.join(sql_literal(p) for p in pids)}) "
        f"THEN {sql_literal(name)}" for name, pids in campaigns.items())
    return F.expr(f"CAST(CASE {branches} END AS STRING)")
