"""Student demographics, identifiers, flags, programs, contacts and subgroups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import school_year_bounds
from chalkline.functions.descriptors import code_of
from chalkline.operators.current import last_per
from chalkline.rules import DEFAULT_PARAMS, RuleParams

TY = ["tenant_code", "api_year"]
STUDENT = [*TY, "student_unique_id"]


def one_per_student(df: DataFrame) -> DataFrame:
    """The record of each student pulled last (ties: greater record id)."""
    return last_per(df.where(F.col("student_unique_id").isNotNull()), STUDENT, ["pull_timestamp", "record_id"])


CATEGORIES = ["all_students", "gender", "grade_level", "race_ethnicity", "lep_code"]


def race_ethnicity(assoc: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """One label per student from the race list and the Hispanic/Latino flag.

    Precedence: Hispanic/Latino, then multiple races, then the single race,
    then unknown.  Codes keep their case.
    """
    races = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce("races", F.array()), lambda r: code_of(r["raceDescriptor"])),
        lambda c: c.isNotNull(),
    )))
    d = assoc.select(*STUDENT, races.alias("races"), "is_hispanic")
    label = (
        F.when(F.col("is_hispanic"), F.lit(params.hispanic_latino_label))
        .when(F.size("races") >= 2, F.lit(params.multiple_races_label))
        .when(F.size("races") == 1, F.col("races")[0])
        .otherwise(F.lit(params.race_unknown_label))
    )
    return d.withColumn("race_ethnicity", label)


def demographics(assoc: DataFrame, school_assoc: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per student with the value of each demographic category.

    The grade level is that of the student's current school association with
    the latest entry date (ties: greater record id).
    """
    re = race_ethnicity(assoc, params).select(*STUDENT, "race_ethnicity")
    grade = last_per(
        school_assoc.select(*STUDENT, "entry_date", "record_id", code_of("grade_descriptor").alias("grade_level")),
        STUDENT, ["entry_date", "record_id"],
    ).select(*STUDENT, "grade_level")
    return assoc.select(
        *STUDENT, F.lit("all_students").alias("all_students"), code_of("sex_descriptor").alias("gender"), code_of("lep_descriptor").alias("lep_code")
    ).join(re, STUDENT, "left").join(grade, STUDENT, "left")


def subgroups(students: DataFrame) -> DataFrame:
    """One row per student and demographic category, from one row per student."""
    pairs = F.array(*[F.struct(F.lit(c).alias("subgroup_category"), F.col(c).alias("subgroup_value")) for c in CATEGORIES])
    return students.select(*STUDENT, F.inline(pairs))


def per_subgroup(students: DataFrame, /, **figures: Column) -> DataFrame:
    """Figures of each tenant-year's subgroups, from one row per student with its demographics."""
    sets = students.groupingSets([[*TY, c] for c in CATEGORIES], *TY, *CATEGORIES)
    grouped = sets.agg(*[figure.alias(name) for name, figure in figures.items()], *[F.grouping(c).alias(f"{c}_left_out") for c in CATEGORIES])
    category = F.coalesce(*[F.when(F.col(f"{c}_left_out") == 0, F.lit(c)) for c in CATEGORIES])
    return grouped.select(*TY, category.alias("subgroup_category"), F.coalesce(*CATEGORIES).alias("subgroup_value"), *figures)


def label_subgroups(groups: DataFrame, category_names: DataFrame, value_names: DataFrame) -> DataFrame:
    """Display names of subgroup categories and values; a value without a name shows itself."""
    cn = (category_names.select("subgroup_category", "subgroup_category_display_name"))
    vn = (value_names.select("subgroup_category", "subgroup_value", "subgroup_value_display_name"))
    g = groups.join(cn, "subgroup_category", "left").join(vn, ["subgroup_category", "subgroup_value"], "left")
    return g.withColumns({
        "category_display_name": F.coalesce("subgroup_category_display_name", "subgroup_category"),
        "value_display_name": F.coalesce("subgroup_value_display_name", "subgroup_value"),
    }).drop("subgroup_category_display_name", "subgroup_value_display_name")


def characteristic_flags(assoc: DataFrame, rule_rows) -> DataFrame:
    """One boolean column per mapped characteristic code (exact case)."""
    codes = F.transform(
        F.coalesce("characteristics", F.array()), lambda c: code_of(c["studentCharacteristicDescriptor"])
    )
    cols = [
        F.coalesce(F.array_contains(codes, r["characteristic_descriptor"]), F.lit(False)).alias(r["indicator_name"])
        for r in rule_rows
    ]
    return assoc.select(*STUDENT, *cols)


def pivot_identifiers(df: DataFrame, keys: list[str], list_col: str, system_field: str, rule_rows) -> DataFrame:
    """One column per identification system named by a rule table.

    Each column holds the greatest ``identificationCode`` among the list's
    elements whose system code equals the rule's ``id_system``; the list is
    read per row with higher-order functions, so nothing is exploded.
    """
    items = F.coalesce(list_col, F.array())
    cols = []
    for r in rule_rows:
        hit = F.filter(items, _system_is(system_field, r["id_system"]))
        cols.append(F.array_max(F.transform(hit, lambda e: e["identificationCode"])).alias(r["id_name"]))
    return df.select(*keys, *cols)


def _system_is(field: str, system: str):
    return lambda e: code_of(e[field]) == system


def _field_is(field: str, value: str):
    return lambda e: e[field] == value


def identification_codes(assoc: DataFrame) -> DataFrame:
    """One row per element of each association's identification code list."""
    return assoc.select(
        *STUDENT, "ed_org_id", F.posexplode("identification_codes").alias("position", "e")
    ).select(
        *STUDENT, "ed_org_id", F.col("position").cast("int").alias("position"),
        code_of("e.studentIdentificationSystemDescriptor").alias("id_system"),
        F.col("e.assigningOrganizationIdentificationCode").alias("assigning_org"),
        F.col("e.identificationCode").alias("identification_code"),
    )


def indicators_wide(assoc: DataFrame, rule_rows) -> DataFrame:
    """Name/value indicators as renamed columns, cast to the rule's type (text when none)."""
    types = {"boolean": "boolean", "integer": "bigint", "int": "int", "decimal": "decimal(18,4)",
             "double": "double", "date": "date"}
    items = F.coalesce("indicators", F.array())
    cols = []
    for r in rule_rows:
        hit = F.filter(items, _field_is("indicatorName", r["original_indicator_name"]))
        val = F.array_max(F.transform(hit, lambda e: e["indicator"]))
        t = types.get((r["type"] or "").lower())
        cols.append((val.try_cast(t) if t else val).alias(r["dim_stu_name"]))
    return assoc.select(*STUDENT, *cols)


def covers(begin, end, day):
    return (begin <= day) & (end.isNull() | (end >= day))


def overlaps_year(begin, end, api_year):
    first, last = school_year_bounds(api_year)
    return (begin <= last) & (end.isNull() | (end >= first))


def special_ed_status(programs: DataFrame, as_of, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student with a special education record: active as of a date, and in the school year."""
    p = programs
    if params.special_ed_excluded_programs:
        p = p.where(F.col("program_name").isNull() | ~F.col("program_name").isin(list(params.special_ed_excluded_programs)))
    b, e = F.col("begin_date"), F.col("end_date")
    return p.groupBy(*STUDENT).agg(
        F.coalesce(F.bool_or(covers(b, e, as_of)), F.lit(False)).alias("is_special_education_active"),
        F.coalesce(F.bool_or(overlaps_year(b, e, F.col("api_year"))), F.lit(False)).alias("is_special_education_annual"),
    )


def program_flags(programs: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Long-format program flags (``<indicator>_active``, ``_annual``, ``_ever``) per student.

    The rule table selects the programs and which flags each emits.  ``ever``
    looks across every school year of the tenant, through a per-tenant
    aggregate joined back on tenant, student and program.
    """
    r = (rules.select(
        "program_name", "indicator_name",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_active", "is_annual", "is_ever")],
    ))
    p = programs.join(r, "program_name")
    b, e = F.col("begin_date"), F.col("end_date")
    per_year = p.groupBy(*STUDENT, "program_name", "indicator_name", "is_active", "is_annual", "is_ever").agg(
        F.coalesce(F.bool_or(covers(b, e, as_of)), F.lit(False)).alias("active"),
        F.coalesce(F.bool_or(overlaps_year(b, e, F.col("api_year"))), F.lit(False)).alias("annual"),
    )
    ever = p.groupBy("tenant_code", "student_unique_id", "program_name").agg(
        F.coalesce(F.bool_or(b <= as_of), F.lit(False)).alias("ever")
    )
    j = per_year.join(ever, ["tenant_code", "student_unique_id", "program_name"])
    flags = F.array(
        F.when(F.col("is_active"), F.struct(F.concat("indicator_name", F.lit("_active")).alias("flag"), F.col("active").alias("value"))),
        F.when(F.col("is_annual"), F.struct(F.concat("indicator_name", F.lit("_annual")).alias("flag"), F.col("annual").alias("value"))),
        F.when(F.col("is_ever"), F.struct(F.concat("indicator_name", F.lit("_ever")).alias("flag"), F.col("ever").alias("value"))),
    )
    out = j.select(*STUDENT, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("f"))
    return out.select(*STUDENT, "f.flag", "f.value").groupBy(*STUDENT, "flag").agg(F.bool_or("value").alias("value"))


def union_programs(frames: dict[str, DataFrame], program_types: dict[str, str]) -> DataFrame:
    """Stack program associations of several resources, tagged with a program type."""
    parts = [df.withColumn("program_type", F.lit(program_types[name])) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def pick_contacts(contacts: DataFrame) -> DataFrame:
    """One row per contact id; the later pulled record wins, ties go to ``contacts``, then to the greater record id."""
    c = contacts.withColumn("_pref", (F.col("name") == "contacts").cast("int"))
    return last_per(c, [*TY, "contact_unique_id"], ["pull_timestamp", "_pref", "record_id"]).drop("_pref")


def contact_points(contacts: DataFrame, email_rows, phone_rows) -> DataFrame:
    """One column per normalized email type and phone type (smallest value when several)."""
    def column(items, type_field, value_field, originals):
        hit = F.filter(F.coalesce(items, F.array()), lambda e: code_of(e[type_field]).isin(originals))
        return F.array_min(F.transform(hit, lambda e: e[value_field]))

    def groups(rows, key, value):
        out: dict[str, list[str]] = {}
        for r in rows:
            if r[key] is not None and r[value] is not None:
                out.setdefault(r[value], []).append(r[key])
        return out

    cols = []
    for norm, originals in groups(email_rows, "original_email_type", "normalized_email_type").items():
        cols.append(column("emails", "electronicMailTypeDescriptor", "electronicMailAddress", originals).alias(f"email_{norm}"))
    for norm, originals in groups(phone_rows, "original_phone_number_type", "normalized_phone_number_type").items():
        cols.append(column("phones", "telephoneNumberTypeDescriptor", "telephoneNumber", originals).alias(f"phone_{norm}"))
    return contacts.select(*TY, "contact_unique_id", *cols)
