"""Column names and roles for the patient record schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from riskprep.errors import ValidationError

KEY = "record_id"
LABEL = "heart_flag"
SPLIT = "data_split"

# Measures used as model features: four lab values, heart rate and three non-invasive blood pressures.
LAB_MEASURES = ("creatinine", "glucose", "ast", "alt")
VITAL_MEASURES = ("hr", "nbps", "nbpd", "nbpm")
MEASURES = LAB_MEASURES + VITAL_MEASURES

# Additional measures in the extended feature table.
EXTRA_MEASURES = (
    "sodium",
    "potassium",
    "troponin_t",
    "ck_mb",
    "hemoglobin",
    "wbc",
    "spo2",
    "resp_rate",
    "temperature",
)


def max_column(measure: str) -> str:
    """Return the name of the feature column that holds a patient's maximum reading of a measure."""
    return f"{measure}_max"


MEASURE_COLUMNS = tuple(map(max_column, MEASURES))
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, "anchor_age")
GENDER, PERIOD = "gender", "anchor_year_group"
DEMOGRAPHICS = (GENDER, "anchor_age", PERIOD)
ADMISSION_CATEGORIES = ("race", "marital_status", "admission_type", "insurance")
CATEGORICAL_COLUMNS = (GENDER, PERIOD, *ADMISSION_CATEGORIES)
FEATURES = (*MEASURE_COLUMNS, *DEMOGRAPHICS, *ADMISSION_CATEGORIES)
RECORD_COLUMNS = (KEY, LABEL, *FEATURES)

# Columns whose names in delivered files and documents differ from those in the tables.
_DECLARED_NAME_OVERRIDES = {
    KEY: "_id",
    "hr_max": "HR_max",
    "nbps_max": "NBPs_max",
    "nbpd_max": "NBPd_max",
    "nbpm_max": "NBPm_max",
}
DECLARED_NAMES = {
    column: _DECLARED_NAME_OVERRIDES.get(column, column) for column in RECORD_COLUMNS
}

ROLES = {
    KEY: "id",
    LABEL: "target",
    **dict.fromkeys(NUMERIC_COLUMNS, "numerical"),
    **dict.fromkeys(CATEGORICAL_COLUMNS, "categorical"),
}

# Encodings for the two recorded genders and for the string labels in some documents
# ("yes" means healthy, so it maps to the negative class).
GENDER_CODES = {"F": 0, "M": 1}
OTHER_GENDER_CODE = -1
LABEL_CODES = {"yes": 0, "no": 1}

IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"
HAS_BINARY_LABEL = f"{LABEL} IN (0, 1)"


@dataclass(frozen=True)
class TableSpec:
    """Column roles for a training table. ``scaled`` is a subset of ``numeric``."""

    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    scaled: Sequence[str]
    dropped: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ValidationError("A column can have only one role.")
        if not all(
            name.isascii() and name.isidentifier()
            for name in (self.key, self.label, *self.features)
        ):
            raise ValidationError(
                "The names of key, label and features may hold only letters, digits and underscores."
            )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.label, *self.features, *self.dropped)


ALL_MEASURE_COLUMNS = tuple(map(max_column, MEASURES + EXTRA_MEASURES))

RECORD_TABLE = TableSpec(
    KEY, LABEL, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, scaled=NUMERIC_COLUMNS
)
COHORT_TABLE = replace(RECORD_TABLE, key="subject_id")
PATIENT_TABLE = replace(
    COHORT_TABLE,
    numeric=(*ALL_MEASURE_COLUMNS, "anchor_age"),
    scaled=ALL_MEASURE_COLUMNS,
)
