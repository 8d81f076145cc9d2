"""The employee warehouse model: staging fields, dimensions, fact and rules.

Everything specific to the employee feed lives here as plain data; the
operators know nothing about employees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 staging fields in file order, and the header names a delivered file
# carries for them (fields bind by position; the header is only checked).
STAGED_FIELDS = [
    "emp_id", "employee_name", "sex", "hire_date", "position_id", "position_desc",
    "department_desc", "shift_desc", "contract_type_desc", "marital_status_desc",
    "birth_date", "citizenship_desc", "race_desc", "salary", "termination_date",
    "situation_id", "situation_desc", "termination_reason",
]
HEADER_NAMES = [
    "EmpID", "EmployeeName", "Sex", "HireDate", "PositionID", "PositionDesc",
    "DepartmentDesc", "ShiftDesc", "ContractTypeDesc", "MaritalStatusDesc",
    "BirthDate", "CitizenshipDesc", "RaceDesc", "Salary", "TerminationDate",
    "SituationID", "SituationDesc", "TerminationReason",
]
FIELD_COUNT = len(STAGED_FIELDS)
MAX_FIELD_WIDTH = 1000
MAX_REJECTS_PER_FILE = 10


@dataclass(frozen=True)
class Dimension:
    name: str          # dimension name, also the ``dimension`` column value
    source: str        # staging description column
    fact_key: str      # fact column holding its key
    width: int         # checked width of the description


# Written load order; position depends on department, nothing else depends.
DIMENSIONS = [
    Dimension("department", "department_desc", "department_id", 50),
    Dimension("position", "position_desc", "position_id", 50),
    Dimension("marital_status", "marital_status_desc", "marital_status_id", 15),
    Dimension("shift", "shift_desc", "shift_id", 15),
    Dimension("race", "race_desc", "race_id", 50),
    Dimension("situation", "situation_desc", "situation_id", 50),
    Dimension("citizenship", "citizenship_desc", "citizenship_id", 50),
    Dimension("contract_type", "contract_type_desc", "contract_type_id", 50),
]
DIMENSION_NAMES = [d.name for d in DIMENSIONS]
BY_NAME = {d.name: d for d in DIMENSIONS}
# Dimensions whose keys the warehouse issues; situation keys are the file's ids.
GENERATED = [d for d in DIMENSIONS if d.name != "situation"]
LOOKED_UP = GENERATED  # the seven keys the fact resolves by description

KEY_MAX = 32767  # smallint keys counting from 1

# Position titles forced into one department key, whichever department holds it.
DEPARTMENT_OVERRIDES = {"accountant i": 1}

# Shift times by normalised label; other shifts have none.
SHIFT_TIMES = {
    "first shift": ("07:00:00", "15:00:00"),
    "second shift": ("15:00:00", "23:00:00"),
    "third shift": ("23:00:00", "07:00:00"),
}

# Checked widths of staged text, in code points after trailing spaces.
TEXT_WIDTHS = {
    "employee_name": 50,
    "sex": 1,
    "position_desc": 50,
    "department_desc": 50,
    "shift_desc": 15,
    "contract_type_desc": 50,
    "marital_status_desc": 15,
    "citizenship_desc": 50,
    "race_desc": 50,
    "situation_desc": 50,
    "termination_reason": 1000,
}
EMP_ID_MAX = 2147483647

# Dimension members in long form, one row per (dimension, member_id).
MEMBER_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("member_id", T.ShortType()),
    T.StructField("member_desc", T.StringType()),
    T.StructField("parent_id", T.ShortType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])
MARK_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("high_water", T.ShortType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("marital_status_id", T.ShortType()),
    T.StructField("position_id", T.ShortType()),
    T.StructField("department_id", T.ShortType()),
    T.StructField("shift_id", T.ShortType()),
    T.StructField("citizenship_id", T.ShortType()),
    T.StructField("contract_type_id", T.ShortType()),
    T.StructField("race_id", T.ShortType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("termination_date", T.DateType()),
    T.StructField("situation_id", T.ShortType()),
    T.StructField("termination_reason", T.StringType()),
    T.StructField("retention_days", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_VALUE_COLUMNS = FACT_COLUMNS[1:]  # all but the merge key
FACT_KEY_COLUMNS = [d.fact_key for d in DIMENSIONS]
COMPUTED_COLUMNS = ["age", "age_group", "retention_days_group", "bad_hiring"]

STAGED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in STAGED_FIELDS]
)
