"""Plain-language explanations of a pass/fail prediction, as column expressions.

The rules read the model's aligned, encoded features. ``feats`` maps a
feature name to a numeric Column, NULL where the feature is absent; an
absent feature gives no reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def certainty_band(p: Column) -> Column:
    """high if p > 0.85 or p < 0.15; moderate if p in [0.65, 0.85] or [0.15, 0.35];
    else low. Compared on the value as given; NULL stays NULL."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when((p > 0.85) | (p < 0.15), F.lit("high"))
            .when(p.between(0.65, 0.85) | p.between(0.15, 0.35), F.lit("moderate"))
            .otherwise(F.lit("low")))


def _whole(v: Column) -> Column:
    """The value truncated toward zero, as decimal text."""
    return v.try_cast("bigint").cast("string")


def reason_columns(feats: Mapping[str, Column], with_hours: Column | bool = True
                   ) -> tuple[Column, Column]:
    """Ordered (positives, negatives) arrays from the five explanation rules.

    ``with_hours`` switches the self-study rule off (the primary model has no
    such feature, so the rule never applies there).
    """
    math = feats.get("math_score")
    english = feats.get("english_score")
    hours = feats.get("weekly_self_study_hours")
    extra = feats.get("extracurricular_activities")
    absence = feats.get("absence_days")
    none = F.lit(None).cast("string")

    def rule(col: Column | None, cond, text) -> Column:
        if col is None:
            return none
        return F.when(cond(col), text(col) if callable(text) else F.lit(text))

    hours_on = F.lit(with_hours) if isinstance(with_hours, bool) else with_hours
    hours_col = None if hours is None else F.when(hours_on, hours)

    positives = F.array_compact(F.array(
        rule(math, lambda c: c > 70, lambda c: F.concat(F.lit("strong math score ("), _whole(c), F.lit(")"))),
        rule(english, lambda c: c > 70, lambda c: F.concat(F.lit("strong English score ("), _whole(c), F.lit(")"))),
        rule(hours_col, lambda c: c > 5, "consistent self-study"),
        rule(extra, lambda c: c != 0, "involvement in extracurriculars"),
        rule(absence, lambda c: c < 5, "very few absences"),
    ))
    negatives = F.array_compact(F.array(
        rule(math, lambda c: c < 40, lambda c: F.concat(F.lit("low math score ("), _whole(c), F.lit(")"))),
        rule(english, lambda c: c < 40, lambda c: F.concat(F.lit("low English score ("), _whole(c), F.lit(")"))),
        rule(hours_col, lambda c: c == 0, "no self-study hours"),
        rule(extra, lambda c: c == 0, "no extracurricular activities"),
        rule(absence, lambda c: c > 20, lambda c: F.concat(_whole(c), F.lit(" absence days"))),
    ))
    return positives, negatives


def two_places(p: Column) -> Column:
    """Probability as text with two decimals, rounded half-even from the exact
    binary value (0.125 -> 0.12, single-precision 0.835 -> 0.83)."""
    return F.regexp_replace(F.format_number(p, 2), ",", "")


def explanation_text(passed: Column, p: Column, positives: Column, negatives: Column) -> Column:
    """Verdict, certainty and reasons as one text.

    Pass: 'Supported by POS. ' then 'Some risks: NEG.'; Fail: 'Driven by NEG. '
    then 'Positive signals: POS.'. A part with an empty list is left out.
    """
    verdict = F.when(passed, F.lit("Pass")).otherwise(F.lit("Fail"))
    head = F.concat(F.lit("This student is predicted to **"), verdict, F.lit("** with "),
                    certainty_band(p), F.lit(" certainty (model output: "), two_places(p),
                    F.lit("). "))
    pos = F.array_join(positives, ", ")
    neg = F.array_join(negatives, ", ")
    has_pos = F.size(positives) > 0
    has_neg = F.size(negatives) > 0
    empty = F.lit("")
    pass_tail = F.concat(
        F.when(has_pos, F.concat(F.lit("Supported by "), pos, F.lit(". "))).otherwise(empty),
        F.when(has_neg, F.concat(F.lit("Some risks: "), neg, F.lit("."))).otherwise(empty))
    fail_tail = F.concat(
        F.when(has_neg, F.concat(F.lit("Driven by "), neg, F.lit(". "))).otherwise(empty),
        F.when(has_pos, F.concat(F.lit("Positive signals: "), pos, F.lit("."))).otherwise(empty))
    return F.concat(head, F.when(passed, pass_tail).otherwise(fail_tail))


def json_features(input_json: Column) -> Column:
    """Stored feature JSON as ``map<string,double>``. A value that is not a number is NULL
    and leaves the others as they are; text that is no JSON object gives NULL."""
    values = F.from_json(input_json, "map<string,string>", {"mode": "PERMISSIVE"})
    return F.transform_values(values, lambda _, value: value.try_cast("double"))


EXPLAINED_FEATURES = ["math_score", "english_score", "weekly_self_study_hours",
                      "extracurricular_activities", "absence_days"]


def explained_struct(input_json: Column) -> Column:
    """The features the explanation rules read, parsed once into a typed struct
    (an absent key, or a value that is not a number, reads as NULL)."""
    ddl = ", ".join(f"{f}: double" for f in EXPLAINED_FEATURES)
    return F.from_json(input_json, f"struct<{ddl}>", {"mode": "PERMISSIVE"})


def struct_features(col_name: str) -> dict[str, Column]:
    return {f: F.col(f"{col_name}.{f}") for f in EXPLAINED_FEATURES}
