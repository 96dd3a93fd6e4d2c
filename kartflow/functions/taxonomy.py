"""Product classification rules.

Categories and sub-categories come from ordered keyword rules on the
lower-cased, trimmed product name; the first rule whose keyword occurs as a
substring wins.  The rules are data, so callers can pass their own lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartflow.functions.similarity import match_score, normalize_for_match, normalize_literal
from kartflow.functions.text import col_, trim_ws

# Category rules, in precedence order: (category, keywords).  The shirt rule
# at the end is split by the full-sleeve keywords below.
CATEGORY_RULES = [
    ("Sweatshirt", ["sweatshirt", "hoodie", "pullover"]),
    ("Polo Shirt", ["polo"]),
    ("Turtle-Neck", ["turtleneck", "turtle-neck", "mock neck"]),
    ("Bundles", ["bundle"]),
    ("T-Shirt", ["active wear", "activewear", "jersy", "jersey", "tank top"]),
    ("Boxer", ["boxer"]),
    ("Jeans", ["jeans"]),
    ("Panjabi", ["panjabi", "punjabi"]),
    ("Twill Chino", ["twill chino", "chino", "twill"]),
    ("Trousers", ["trousers", "trouser"]),
    ("Mask", ["mask"]),
    ("Leather Bag", ["bag", "backpack"]),
    ("Water Bottle", ["water bottle"]),
    ("Wallet", ["wallet"]),
    ("Belt", ["belt"]),
    ("Sweater", ["sweater", "cardigan", "knitwear"]),
    ("T-Shirt", ["t-shirt", "t shirt", "tee"]),
]
SHIRT_KEYWORD = "shirt"
FULL_SLEEVE_KEYWORDS = ["full sleeve", "long sleeve", "fs", "l/s", "fullsleeve"]

# Labels tried by the fuzzy fallback, in tie-break order.
FUZZY_LABELS = [
    "Boxer", "Jeans", "Panjabi", "Twill Chino", "Trousers", "Mask", "Leather Bag",
    "Water Bottle", "Wallet", "Belt", "Sweater", "Sweatshirt", "Polo Shirt",
    "Turtle-Neck", "T-Shirt", "FS Shirt", "HS Shirt",
]
FUZZY_MIN_SCORE = 85.0  # a label must score strictly above this
DEFAULT_CATEGORY = "Others"

# Sub-category rules per category: (sub_category, keywords), first match wins;
# a category's default (when no rule matches) follows in SUBCATEGORY_DEFAULTS.
SUBCATEGORY_RULES = {
    "Jeans": [
        ("Regular Fit Jeans", ["regular"]),
        ("Slim Fit Jeans", ["slim"]),
        ("Straight Fit Jeans", ["straight"]),
    ],
    "T-Shirt": [
        ("Drop Shoulder", ["drop shoulder"]),
        ("Tank Top", ["tank top"]),
        ("Active Wear", ["active wear", "activewear"]),
        ("Jersy", ["jersy", "jersey"]),
        ("FS-T-Shirt", ["full sleeve", "long sleeve", "fs"]),
    ],
    "FS Shirt": [
        ("Flannel Shirt", ["flannel"]),
        ("Denim Shirt", ["denim"]),
        ("Oxford Shirt", ["oxford"]),
        ("Kaftan Shirt", ["kaftan"]),
        ("FS Casual Shirt", ["casual"]),
    ],
    "HS Shirt": [
        ("Contrast Shirt", ["contrast"]),
        ("HS Casual Shirt", ["casual"]),
    ],
    "Wallet": [
        ("Passport Holder", ["passport"]),
        ("Card Holder", ["card holder"]),
        ("Long Wallet", ["long"]),
        ("Bifold Wallet", ["bifold"]),
        ("Trifold Wallet", ["trifold"]),
    ],
    "Panjabi": [("Old Panjabi", ["embroidered cotton panjabi"])],
    "Sweatshirt": [
        ("Cotton Terry Sweatshirt", ["cotton terry"]),
        ("French Terry Sweatshirt", ["french terry"]),
    ],
    "Twill Chino": [
        ("Twill Chino Pant", ["pant"]),
        ("Twill Joggers", ["joggers"]),
        ("Five Pockets", ["five pockets"]),
    ],
    "Trousers": [
        ("Joggers", ["joggers"]),
        ("Cotton Trousers", ["regular fit"]),
    ],
}
SUBCATEGORY_DEFAULTS = {"T-Shirt": "HS T-Shirt"}
# Bundle parts: (keyword, label) in listing order.
BUNDLE_PARTS = [("jeans", "Jeans"), ("shirt", "Shirt"), ("t-shirt", "T-Shirt")]


def _lower_name(c) -> Column:
    return F.lower(trim_ws(col_(c)))


def _has_any(n: Column, keywords) -> Column:
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | n.contains(kw)
    return cond


def fuzzy_label(name, labels=None, min_score: float = FUZZY_MIN_SCORE) -> Column:
    """Best label scoring strictly above ``min_score``, ties by list order; else null.

    The labels are one literal array scored by a single ``transform`` and
    picked with ``array_max`` (score, then earlier label), which keeps the
    expression small however many labels there are.  Labels whose length
    cannot reach the score skip the edit distance.
    """
    labels = FUZZY_LABELS if labels is None else labels
    entries = []
    for i, label in enumerate(labels):
        lab = normalize_literal(label)
        entries.append(
            F.struct(
                F.lit(-i).alias("neg_pos"),
                F.lit(label).alias("label"),
                F.lit(lab).alias("norm"),
                F.lit(" ".join(sorted(lab.split(" ")))).alias("sorted"),
            )
        )
    norm = normalize_for_match(name)

    def score(entry):
        n_len = F.length(norm)
        l_len = F.length(entry["norm"])
        longer = F.greatest(n_len, l_len)
        reachable = (F.abs(n_len - l_len) * 100) <= longer * (100 - min_score)
        value = match_score(norm, entry["norm"], None, entry["sorted"])
        return F.struct(
            F.when(reachable, value).otherwise(F.lit(0.0)).alias("score"),
            entry["neg_pos"].alias("neg_pos"),
            entry["label"].alias("label"),
        )

    best = F.array_max(F.transform(F.array(*entries), score))
    return F.when(best["score"] > F.lit(min_score), best["label"])


def classify_category(name, rules=None, fuzzy: bool = True) -> Column:
    """Shop category of a product name (see ``CATEGORY_RULES``).

    Keyword rules first; then the shirt split; then, optionally, the fuzzy
    fallback against ``FUZZY_LABELS``; else ``Others``.  Null or empty names
    are ``Others``.
    """
    rules = CATEGORY_RULES if rules is None else rules
    n = _lower_name(name)
    expr = F.when(n.isNull() | (n == ""), F.lit(DEFAULT_CATEGORY))
    for label, keywords in rules:
        expr = expr.when(_has_any(n, keywords), F.lit(label))
    expr = expr.when(
        n.contains(SHIRT_KEYWORD),
        F.when(_has_any(n, FULL_SLEEVE_KEYWORDS), F.lit("FS Shirt")).otherwise(F.lit("HS Shirt")),
    )
    fallback = F.coalesce(fuzzy_label(n), F.lit(DEFAULT_CATEGORY)) if fuzzy else F.lit(DEFAULT_CATEGORY)
    return expr.otherwise(fallback)


def classify_subcategory(name, category) -> Column:
    """Sub-category inside a category (see ``SUBCATEGORY_RULES``).

    Bundles list their detected parts, ``Bundle (Jeans, Shirt)``, or are just
    ``Bundle``.  Without a matching rule, or for an empty name, the result is
    the category itself (``HS T-Shirt`` for T-shirts).
    """
    n = _lower_name(name)
    cat = col_(category)
    expr = F.when(n.isNull() | (n == ""), cat)
    for cat_name, rules in SUBCATEGORY_RULES.items():
        inner = None
        for label, keywords in rules:
            cond = _has_any(n, keywords)
            inner = F.when(cond, F.lit(label)) if inner is None else inner.when(cond, F.lit(label))
        default = F.lit(SUBCATEGORY_DEFAULTS.get(cat_name, cat_name))
        expr = expr.when(cat == cat_name, inner.otherwise(default))
    parts = F.array_compact(
        F.array(*[F.when(n.contains(kw), F.lit(label)) for kw, label in BUNDLE_PARTS])
    )
    bundle = F.when(F.size(parts) > 0, F.concat(F.lit("Bundle ("), F.array_join(parts, ", "), F.lit(")"))).otherwise(
        F.lit("Bundle")
    )
    expr = expr.when(cat == "Bundles", bundle)
    return expr.otherwise(cat)


@dataclass(frozen=True)
class Rule:
    """One rulebook rule: every group in ``all_of`` needs one of its keywords
    present, and no keyword of ``none_of`` may be present."""

    label: str
    all_of: list = field(default_factory=list)
    none_of: list = field(default_factory=list)


def _rule_condition(n: Column, rule: Rule) -> Column:
    cond = F.lit(True)
    for group in rule.all_of:
        cond = cond & _has_any(n, group)
    if rule.none_of:
        cond = cond & ~_has_any(n, rule.none_of)
    return cond


# Sales by department of the shop: who buys for it and where it is shown.
DEPARTMENT_RULEBOOK = [
    Rule("Gift Sets", [["bundle", "combo", "gift", "choose any"]]),
    Rule("Festive Wear", [["panjabi", "kaftan", "embroidered"]]),
    Rule("Sportswear", [["active wear", "jersey", "joggers"]]),
    Rule("Underwear", [["boxer", "tank top"]]),
    Rule("Winter Wear", [["hoodie", "sweatshirt", "sweater", "sweeter", "cardigan", "knitwear", "pullover", "turtleneck"]]),
    Rule("Bottoms", [["jeans", "jeens", "trouser", "pant", "chino"]]),
    Rule("T-Shirts", [["t-shirt", "tee", "polo", "drop shoulder"]]),
    Rule("Shirts", [["shirt"]]),
    Rule("Accessories", [["wallet", "holder", "belt", "bag", "backpack", "bottle", "mask"]]),
]

# Stock by the way it is stored.
STORAGE_RULEBOOK = [
    Rule("Packed Sets", [["bundle", "combo", "gift"]]),
    Rule("Small Parts Drawer", [["wallet", "holder", "belt", "mask"]]),
    Rule("Open Shelf", [["bottle", "bag", "backpack"]]),
    Rule("Hanging Rail", [["panjabi", "kaftan", "shirt"]], ["t-shirt", "sweatshirt", "tee"]),
    Rule("Heavy Shelf", [["jeans", "jeens", "denim", "hoodie", "sweater", "sweeter", "cardigan", "knitwear", "pullover", "sweatshirt"]]),
    Rule("Folded Shelf", [["t-shirt", "tee", "polo", "jersey", "trouser", "pant", "chino", "joggers", "boxer", "tank top", "turtleneck", "active wear"]]),
]
RULEBOOKS = {"sales": DEPARTMENT_RULEBOOK, "stock": STORAGE_RULEBOOK}


def classify_by_rulebook(name, rulebook="sales", default: str = DEFAULT_CATEGORY) -> Column:
    """First rule of the rulebook that holds for the lower-cased name, else ``default``."""
    rules = RULEBOOKS[rulebook] if isinstance(rulebook, str) else rulebook
    n = F.coalesce(_lower_name(name), F.lit(""))
    expr = None
    for rule in rules:
        cond = _rule_condition(n, rule)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(F.lit(default))
