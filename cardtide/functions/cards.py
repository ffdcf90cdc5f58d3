"""Column expressions deriving card features from catalog attributes.

Stats such as power and toughness are number-like text (``*``, ``1+*``, ``X``,
``1.5`` occur), so every numeric reading goes through a pattern check or a
``try_`` cast and never raises under ANSI mode.  All expressions are built-in
Spark functions and run inside whole-stage code generation (higher-order array
functions are interpreted in the JVM, still without Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven main card types; any other word left of the type-line dash is a modifier.
MAIN_TYPES = ["Creature", "Land", "Instant", "Sorcery", "Enchantment", "Artifact", "Planeswalker"]

# The five colors of a color identity, in the conventional order.
COLORS = ["W", "U", "B", "R", "G"]

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pt_type(power: str | Column = "power", toughness: str | Column = "toughness") -> Column:
    """``none`` (a stat missing), ``variable`` (``*``, toughness <= '0' as text, or not an integer), else ``static``."""
    p, t = _c(power), _c(toughness)
    variable = (
        p.contains("*")
        | t.contains("*")
        | (t <= F.lit("0"))
        | ~p.rlike(INTEGER_TEXT)
        | ~t.rlike(INTEGER_TEXT)
    )
    return F.when(p.isNull() | t.isNull(), "none").when(variable, "variable").otherwise("static")


def static_int(col: str | Column, kind: Column) -> Column:
    """The integer value of a stat on static rows, 0 elsewhere."""
    return F.when(kind == "static", F.trim(_c(col)).try_cast("int")).otherwise(F.lit(0))


def creature_columns(power="power", toughness="toughness", cmc="cmc") -> dict[str, Column]:
    kind = pt_type(power, toughness)
    p = static_int(power, kind)
    t = static_int(toughness, kind)
    static = kind == "static"
    avg = (p + t) / F.lit(2.0)
    return {
        "pt_type": kind,
        "power_n": p,
        "toughness_n": t,
        "pt_ratio": F.when(static, F.try_divide(p.cast("double"), t.cast("double"))),
        "avg_pt": F.when(static, avg),
        "cmc_per_avg_pt": F.when(static & (avg != 0), _c(cmc) / avg),
    }


def creature_ext_columns(power="power", toughness="toughness", cmc="cmc") -> dict[str, Column]:
    kind = pt_type(power, toughness)
    static = kind == "static"
    p = static_int(power, kind)
    t = static_int(toughness, kind)
    s = p.cast("double") + t.cast("double")
    prod = p.cast("double") * t.cast("double")
    return {
        # A sum or product beyond an int is null; the measures from it are not.
        "pt_sum": F.when(static, F.try_add(p, t)),
        "pt_prod": F.when(static, F.try_multiply(p, t)),
        "pt_sqrt": F.when(static & (prod >= 0), F.sqrt(prod)),
        "cmc_per_pt_sum": F.when(static & (s != 0), _c(cmc) / s),
        "cmc_per_pt_sqrt": F.when(static & (prod > 0), _c(cmc) / F.sqrt(prod)),
    }


def loyalty_columns(loyalty="loyalty") -> dict[str, Column]:
    """An optional minus sign and digits only is a static loyalty; anything else is 0 and variable."""
    c = _c(loyalty)
    ok = c.isNotNull() & c.rlike(r"^-?[0-9]+\z")
    return {
        "loyalty_n": F.when(ok, c.try_cast("int")).otherwise(F.lit(0)),
        "l_type": F.when(ok, "static").otherwise("variable"),
    }


def cost_columns(mana_cost="mana_cost", colors="colors") -> dict[str, Column]:
    """Casting difficulty: cost length minus 2, and 5 per color minus 2."""
    m = _c(mana_cost)
    generic_single = m.rlike(r"^\{[^{}]*\}$") & ~m.rlike(r"^\{[WUBRG]\}$")
    length = F.when(m.isNull() | generic_single, F.lit(0)).otherwise(F.length(m))
    n = F.size(_c(colors))
    color = F.when(_c(colors).isNull() | (n == 0), F.lit(0)).otherwise(n * 5 - 2)
    return {"mana_intensity": (length - 2).cast("int"), "color_intensity": color.cast("int")}


def ability_columns(text="oracle_text") -> dict[str, Column]:
    """Text blocks (split on line breaks) and counts of activated, triggered and mana abilities."""
    t = F.coalesce(_c(text), F.lit(""))
    return {
        "blocks": F.size(F.split(t, "\r*\n")).cast("int"),
        "activated": F.regexp_count(t, F.lit(":")).cast("int"),
        "triggered": F.regexp_count(t, F.lit("When|At|As")).cast("int"),
        "mana_abilities": F.regexp_count(t, F.lit("Add|add")).cast("int"),
    }


def type_set_columns(type_line="type_line") -> dict[str, Column]:
    """Sorted distinct main types, modifiers and subtypes over the faces of a type line."""
    dash = " — "
    faces = F.transform(F.split(F.coalesce(_c(type_line), F.lit("")), "//"), lambda f: F.trim(f))

    def words(col: Column) -> Column:
        return F.filter(F.split(F.trim(col), r"\s+"), lambda w: w != "")

    left = F.flatten(F.transform(faces, lambda f: words(F.substring_index(f, dash, 1))))
    right = F.flatten(
        F.transform(
            faces,
            lambda f: F.when(F.locate(dash, f) > 0, words(f.substr(F.locate(dash, f) + F.lit(len(dash)), F.lit(1 << 30)))).otherwise(
                F.array().cast("array<string>")
            ),
        )
    )
    mains = F.array(*[F.lit(x) for x in MAIN_TYPES])
    return {
        "main_types": F.array_sort(F.array_distinct(F.filter(left, lambda w: F.array_contains(mains, w)))),
        "modifiers": F.array_sort(F.array_distinct(F.filter(left, lambda w: ~F.array_contains(mains, w)))),
        "subtypes": F.array_sort(F.array_distinct(right)),
    }


def color_columns(identity="color_identity") -> dict[str, Column]:
    c = F.coalesce(_c(identity), F.array().cast("array<string>"))
    return {f"color_{x.lower()}": F.array_contains(c, x).cast("int") for x in COLORS}
