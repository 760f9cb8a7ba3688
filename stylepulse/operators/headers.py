"""Header handling for uploaded files: role binding, renaming, cleaning, validation.

Role binding compares lower-cased headers exactly (no trimming). For each role
the first alias in list order that some header equals wins; among several
headers equal to it, the last column wins. Positions are computed per file
from its header array with array functions, so binding is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header aliases per upload slot and role, in priority order.
SALES_ROLES = {
    "date": ["created on", "order date", "order_date", "created_on", "created date", "date", "order creation date"],
    "style": ["style id", "style_id", "style code", "stylecode", "product id", "productid", "product code"],
    "price": ["final price", "selling price", "selling_price", "sale price", "net price", "unit price", "item price",
              "price", "gmv", "gross gmv", "net amount"],
}
RETURNS_ROLES = {
    "date": ["return_registered_on", "return registered on", "return date", "return_date", "registered on",
             "registered_on", "created on", "created_on"],
    "style": ["style_id", "style id", "style code", "stylecode", "product id", "productid"],
    "quantity": ["quantity", "qty returned", "quantity returned", "units returned", "return qty", "qty",
                 "return quantity"],
    "type": ["status", "return reason type", "return_type", "type", "return type"],
    "reason": ["reason", "return reason", "return_reason", "sub reason"],
}
CATALOG_ROLES = {
    "style": ["style id", "style_id", "style code", "stylecode", "product id", "productid", "product code"],
    "brand": ["brand", "brand name", "brand_name"],
    "live_date": ["first updated", "first_updated", "created", "live date"],
}
ROLES_BY_SLOT = {"sales": SALES_ROLES, "returns": RETURNS_ROLES, "catalog": CATALOG_ROLES}
# Loose catalog style match: the leftmost header containing one of these.
CATALOG_STYLE_KEYWORDS = ["style", "product", "code", "id", "sku"]
REQUIRED_ROLES = {"sales": ["date", "style"], "returns": ["date", "style"], "catalog": ["style"]}


def _last_position(lowered: Column, alias: str) -> Column:
    """1-based position of the last element equal to ``alias``, null if none."""
    from_end = F.array_position(F.reverse(lowered), F.lit(alias))
    return F.when(from_end > 0, F.size(lowered) - from_end + 1)


def role_position(header: Column, aliases: list[str]) -> Column:
    """1-based column of the role in a header array, null when unresolved."""
    lowered = F.transform(header, F.lower)
    return F.coalesce(*[_last_position(lowered, a) for a in aliases]).cast("int")


def catalog_style_position(header: Column) -> Column:
    lowered = F.transform(header, F.lower)
    exact = F.coalesce(*[_last_position(lowered, a) for a in CATALOG_ROLES["style"]])
    loose_hits = F.filter(
        F.transform(lowered, lambda h, i: F.when(_contains_any(h, CATALOG_STYLE_KEYWORDS), i + 1)),
        lambda p: p.isNotNull(),
    )
    return F.coalesce(exact, F.try_element_at(loose_hits, F.lit(1))).cast("int")


def _contains_any(text: Column, keywords: list[str]) -> Column:
    cond = F.lit(False)
    for k in keywords:
        cond = cond | text.contains(k)
    return cond


def role_positions(slot: str, header: Column) -> dict[str, Column]:
    """Role name to position column for one slot's role set."""
    out = {role: role_position(header, aliases) for role, aliases in ROLES_BY_SLOT[slot].items()}
    if slot == "catalog":
        out["style"] = catalog_style_position(header)
    return out


def project_roles(headers: DataFrame) -> DataFrame:
    """One row per (file, resolved role) with the bound header and its position.

    ``headers`` has ``file_id``, ``slot`` and ``header`` (the header array).
    """
    parts = []
    for slot, roles in ROLES_BY_SLOT.items():
        positions = role_positions(slot, F.col("header"))
        entries = F.array(*[F.struct(F.lit(r).alias("role"), positions[r].alias("column_no")) for r in roles])
        part = headers.where(F.col("slot") == slot).select("file_id", "slot", "header", F.inline(entries))
        parts.append(part)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("column_no").isNotNull()).select(
        "file_id", "slot", "role", F.element_at("header", F.col("column_no")).alias("header"), "column_no"
    )


# Keyword renaming rules: (keywords, new name); date keywords map per slot.
DATE_NAME_BY_SLOT = {"sales": "OrderDate", "returns": "ReturnDate", "catalog": "FirstUpdated"}
RENAME_RULES = [
    (["style", "product", "code"], "StyleID"),
    (["qty", "quantity"], "Quantity"),
    (["price", "gmv", "amount"], "Price"),
    (["brand"], "Brand"),
    (["reason"], "Reason"),
    (["type", "status"], "ReturnType"),
]
# The binding role whose aliases decide which header keeps a new name.
_ROLE_OF_NAME = {
    "OrderDate": ("sales", "date"), "ReturnDate": ("returns", "date"), "FirstUpdated": ("catalog", "live_date"),
    "StyleID": (None, "style"), "Quantity": ("returns", "quantity"), "Price": ("sales", "price"),
    "Brand": ("catalog", "brand"), "Reason": ("returns", "reason"), "ReturnType": ("returns", "type"),
}


def _aliases_for(name: str) -> list[str]:
    slot, role = _ROLE_OF_NAME[name]
    slots = [slot] if slot else list(ROLES_BY_SLOT)
    out: list[str] = []
    for s in slots:
        out += [a for a in ROLES_BY_SLOT[s].get(role, []) if a not in out]
    return out


def standard_name(header: Column, slot: Column) -> Column:
    """The keyword-based standard name of a header; null when no rule matches."""
    h = F.lower(header)
    date_name = F.coalesce(*[F.when(slot == s, F.lit(n)) for s, n in DATE_NAME_BY_SLOT.items()])
    expr = F.when(_contains_any(h, ["date", "created", "order"]), date_name)
    for keywords, name in RENAME_RULES:
        expr = expr.when(_contains_any(h, keywords), F.lit(name))
    return expr


def standardize_headers(header_rows: DataFrame) -> DataFrame:
    """Rename headers to standard names; when several headers of a file get the
    same name, the one equal to an alias of that role keeps it (else the
    leftmost) and the others keep their original header.

    ``header_rows`` has one row per header field: ``file_id``, ``slot``,
    ``column_no``, ``header``.
    """
    named = header_rows.withColumn("__name", standard_name(F.col("header"), F.col("slot")))
    is_alias = F.lit(False)
    for name in _ROLE_OF_NAME:
        is_alias = is_alias | ((F.col("__name") == name) & F.lower("header").isin(*_aliases_for(name)))
    w = Window.partitionBy("file_id", "__name").orderBy(F.when(is_alias, 0).otherwise(1), F.col("column_no"))
    ranked = named.withColumn("__rank", F.row_number().over(w))
    keeps_name = F.col("__name").isNotNull() & (F.col("__rank") == 1)
    return ranked.select(
        "file_id",
        "column_no",
        "header",
        F.when(keeps_name, F.col("__name")).otherwise(F.col("header")).alias("name"),
    )


def clean_header_text(header: Column) -> Column:
    """Keep letters, digits and white space; collapse spaces; title-case letters.

    A letter is upper-case when the character before it is not a letter (or
    it starts the name) and lower-case otherwise.
    """
    kept = F.regexp_replace(header, r"(?U)[^\p{L}\p{Nd}\s]", "")
    squeezed = F.regexp_replace(F.regexp_replace(kept, r"(?U)\s+", " "), r"^ | $", "")
    chars = F.split(squeezed, "", -1)
    titled = F.transform(
        chars,
        lambda c, i: F.when((i == 0) | ~F.coalesce(F.element_at(chars, i).rlike(r"^\p{L}$"), F.lit(False)), F.upper(c))
        .otherwise(F.lower(c)),
    )
    return F.when(squeezed == "", F.lit("")).otherwise(F.array_join(titled, ""))


def clean_headers(header_rows: DataFrame) -> DataFrame:
    """Cleaned header names; a repeated cleaned name gets ``_<column_no>``.

    Cleaning removes underscores, so the suffix can never collide with
    another cleaned name of the file.
    """
    cleaned = header_rows.withColumn("cleaned", clean_header_text(F.col("header")))
    w = Window.partitionBy("file_id", "cleaned").orderBy("column_no")
    return cleaned.select(
        "file_id",
        "column_no",
        "header",
        F.when(F.row_number().over(w) > 1, F.concat("cleaned", F.lit("_"), F.col("column_no").cast("string")))
        .otherwise(F.col("cleaned"))
        .alias("cleaned"),
    )
