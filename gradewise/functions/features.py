"""Column expressions for class groups, feature encoding and pass labels.

Everything here returns a ``Column`` so it runs inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class groups and the features each group's model reads, in model order.
GROUP_FEATURES = {
    "primary": ["math_score", "english_score", "physics_score", "absence_days",
                "extracurricular_activities"],
    "middle": ["math_score", "english_score", "physics_score", "absence_days",
               "weekly_self_study_hours", "extracurricular_activities"],
    "secondary": ["math_score", "english_score", "physics_score", "biology_score",
                  "chemistry_score", "history_score", "geography_score", "absence_days",
                  "weekly_self_study_hours", "extracurricular_activities",
                  "career_aspiration", "part_time_job"],
}
GROUPS = ["primary", "middle", "secondary"]

# Subjects that decide the pass label, and how many must reach the pass mark.
LABEL_SUBJECTS = {
    "primary": (["math_score", "english_score", "physics_score"], 2),
    "middle": (["math_score", "english_score", "physics_score"], 2),
    "secondary": (["math_score", "english_score", "physics_score", "biology_score",
                   "chemistry_score", "history_score", "geography_score"], 5),
}
PASS_MARK = 40

SCORE_COLUMNS = ["math_score", "english_score", "physics_score", "biology_score",
                 "chemistry_score", "history_score", "geography_score"]
BOOLEAN_COLUMNS = ["part_time_job", "extracurricular_activities"]
CATEGORICAL_COLUMNS = ["gender", "part_time_job", "extracurricular_activities",
                       "career_aspiration"]
IDENTITY_COLUMNS = ["id", "first_name", "last_name", "email"]

# Limits of the entry form, inclusive.
NUMERIC_LIMITS = {
    "absence_days": (0, 365),
    "weekly_self_study_hours": (0, 40),
    **{c: (0, 100) for c in SCORE_COLUMNS},
}
CLASS_LEVEL_LIMITS = (1, 10)


def class_group(level: Column | str) -> Column:
    """Band a class level: 5 or less primary, 6 to 8 middle, above 8 secondary."""
    lvl = F.col(level) if isinstance(level, str) else level
    return (F.when(lvl <= 5, F.lit("primary"))
            .when(lvl <= 8, F.lit("middle"))
            .when(lvl > 8, F.lit("secondary")))


def boolean_text(value: Column | str) -> Column:
    """Normalise boolean text: trimmed, lower-cased ``true``/``false``, else NULL."""
    v = F.lower(F.trim(F.col(value) if isinstance(value, str) else value))
    return F.when(v.isin("true", "false"), v)


def category_text(name: str, value: Column) -> Column:
    """The text a categorical column is looked up by in its vocabulary."""
    if name in BOOLEAN_COLUMNS:
        return boolean_text(value)
    return value


def pass_label(group: str, cols: dict[str, Column] | None = None) -> Column:
    """1 when enough of the group's subjects reach the pass mark; NULL marks do not count."""
    subjects, quorum = LABEL_SUBJECTS[group]
    get = (lambda c: cols[c]) if cols else F.col
    passed = [F.when(get(s) >= PASS_MARK, 1).otherwise(0) for s in subjects]
    total = passed[0]
    for p in passed[1:]:
        total = total + p
    return F.when(total >= quorum, 1).otherwise(0)


def vocabulary_lookup(value: Column, vocab: dict[str, int]) -> Column:
    """Code of ``value`` in a vocabulary held as a literal map; NULL if it is not there."""
    if not vocab:
        return F.lit(None).cast("int")
    pairs = []
    for key, code in sorted(vocab.items(), key=lambda kv: kv[1]):
        pairs.extend([F.lit(key), F.lit(int(code))])
    return F.try_element_at(F.create_map(*pairs), value)


def plain_number(text: Column) -> Column:
    """Parse trimmed text that is a plain decimal number (optional sign, digits,
    optional point with fraction digits) to double; anything else, a decimal
    comma included, is NULL."""
    t = F.trim(text)
    ok = t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))
