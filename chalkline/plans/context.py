"""Access to one deployment's stored tables, rule tables and parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import rules as R
from chalkline.operators.current import FieldSpec, current_records, drop_deleted, latest_versions, staged_fields, tombstones
from chalkline.sources.crosswalk import rule_rows_from_text, rule_table_from_text, seed_texts
from chalkline.sources.tables import ENVELOPE_TABLES, read_table

# Rule tables a deployment may replace, by file name, with their defaults.
DEFAULT_RULE_TEXT = {
    "xwalk_attendance_events.csv": R.ATTENDANCE_EVENTS,
    "xwalk_calendar_events.csv": R.CALENDAR_EVENTS,
    "xwalk_discipline_actions.csv": R.DISCIPLINE_ACTIONS,
    "xwalk_letter_grades.csv": R.LETTER_GRADES,
    "xwalk_grade_levels.csv": R.GRADE_LEVELS,
    "absentee_categories.csv": R.ABSENTEE_CATEGORIES,
    "xwalk_subgroup_category_display_names.csv": R.SUBGROUP_CATEGORY_NAMES,
    "xwalk_subgroup_value_display_names.csv": R.SUBGROUP_VALUE_NAMES,
    # Tables without general rules: a deployment that does not supply them has none.
    "xwalk_discipline_behaviors.csv": "behavior_type,severity_order\n",
    "xwalk_network_association_types.csv": "network_purpose,association_type,network_type\n",
    "xwalk_student_assessment_subject.csv": "assessment_identifier,namespace,score_name,score_result,academic_subject\n",
    "xwalk_student_programs.csv": "program_name,indicator_name,is_active,is_annual,is_ever\n",
}


def per_deployment(fn):
    """Build a derived DataFrame once per deployment; later calls reuse the same plan node."""
    import functools

    @functools.wraps(fn)
    def wrapper(dep: "Deployment", *args):
        key = (fn.__module__, fn.__qualname__, args)
        if key not in dep._memo:
            dep._memo[key] = fn(dep, *args)
        return dep._memo[key]

    return wrapper


class Deployment:
    """The stored tables under ``root`` plus the rules that apply to them."""

    def __init__(self, spark: SparkSession, root: str, params: R.RuleParams = R.DEFAULT_PARAMS,
                 staged: str | None = None):
        """``staged`` names a folder written by :func:`stage_current` whose current
        records replace the resolution of raw pulls in every model."""
        self.spark = spark
        self.root = root
        self.params = params
        self.staged = staged
        self._tables: dict[str, DataFrame] = {}
        self._tombstones: DataFrame | None = None
        self._memo: dict = {}
        self._stored: set[str] = set()
        self._rules: dict[str, DataFrame] = {}
        self._seed_text: dict[str, str] | None = None

    def table(self, name: str) -> DataFrame:
        """A stored table, read once per deployment (the same plan node is reused)."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def as_of(self, time: str) -> Deployment:
        """The same deployment with only the rows, tombstones included, that were pulled before a time."""
        past = Deployment(self.spark, self.root, self.params)
        past._tables = dict(self._tables)
        for name in ENVELOPE_TABLES:
            past._tables[name] = self.table(name).where(F.col("pull_timestamp") < F.lit(time).cast("timestamp_ntz"))
        return past

    def envelope(self, name: str, names: Iterable[str] | None = None) -> DataFrame:
        df = self.table(name)
        return df if names is None else df.where(F.col("name").isin(list(names)))

    def tombstones(self) -> DataFrame:
        """Latest tombstone per record key, shared by every model of the deployment."""
        if self._tombstones is None:
            self._tombstones = tombstones(self.table("delete_records"))
        return self._tombstones

    def current(
        self,
        table: str,
        names: str | Iterable[str],
        fields: FieldSpec | None = None,
        *,
        keep_text: bool = False,
        count_versions: bool = False,
    ) -> DataFrame:
        """Current records of some resources of one envelope table."""
        names = [names] if isinstance(names, str) else list(names)
        key = ("current", table, tuple(names), tuple(sorted((fields or {}).items())), keep_text, count_versions)
        if key in self._memo:
            return self._memo[key]
        if self.staged and not count_versions:
            if "__staged__" not in self._tables:
                self._tables["__staged__"] = self.spark.read.parquet(self.staged)
            rows = self._tables["__staged__"].where(F.col("name").isin(names))
            self._memo[key] = staged_fields(rows, fields, keep_text=keep_text)
            return self._memo[key]
        raw = self.envelope(table, names)
        latest = latest_versions(raw, fields, keep_text=keep_text, count_versions=count_versions)
        self._memo[key] = drop_deleted(latest, self.tombstones())
        return self._memo[key]

    def remember(self, fn, df: DataFrame) -> DataFrame:
        """Give later callers of a per-deployment function this table instead of its plan."""
        self._memo[(fn.__module__, fn.__qualname__, ())] = df
        self._stored.add(fn.__qualname__)
        return df

    def remembers(self, fn) -> bool:
        """Whether callers of a per-deployment function get a stored table."""
        return fn.__qualname__ in self._stored

    def rule_text(self, file_name: str) -> str:
        """CSV text of a rule table: the deployment's stored file, else the built-in default, else nothing."""
        if self._seed_text is None:
            self._seed_text = seed_texts(self.table("seed_files"))
        return self._seed_text.get(file_name, DEFAULT_RULE_TEXT.get(file_name, ""))

    def rule(self, file_name: str, on_duplicate: str = "error") -> DataFrame:
        """A rule table as a small typed DataFrame (for broadcast joins)."""
        key = f"{file_name}|{on_duplicate}"
        if key not in self._rules:
            self._rules[key] = rule_table_from_text(self.spark, self.rule_text(file_name), file_name, on_duplicate)
        return self._rules[key]

    def rule_rows(self, file_name: str, on_duplicate: str = "error") -> list[dict]:
        """Typed rows of a rule table, for rules that name output columns or literal sets."""
        return rule_rows_from_text(self.rule_text(file_name), file_name, on_duplicate)


def stage_current(dep: Deployment, out_dir: str, tables=("edorg_records", "student_records",
                                                        "attendance_records", "outcome_records")) -> str:
    """Resolve current records of every resource once and store them by resource name.

    One aggregation per build instead of one per model: every later model of
    a :class:`Deployment` built with ``staged=out_dir`` reads the stored
    current records of the resources it needs (partition pruning on the
    name) and only extracts its fields.
    """
    from functools import reduce

    raw = reduce(DataFrame.unionByName, [dep.table(t) for t in tables])
    cur = current_records(raw, dep.table("delete_records"), keep_text=True)
    cur.write.mode("errorifexists").partitionBy("name").parquet(out_dir)
    return out_dir
