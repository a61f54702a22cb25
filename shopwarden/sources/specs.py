"""Table schema definitions: column types, length limits, defaults and identity columns."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from shopwarden.functions.text import quoted


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL expression used when a write omits the column.

    `Warehouse.append_accepted` validates rows against `width` (in characters) and `required`.
    """

    type: str = "string"
    width: int | None = None
    required: bool = False
    default: str | None = None


WRITE_TIME = Field("timestamp", default="current_timestamp()")
UNSET_FLAG = Field("boolean", default="false")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A type name in `fields` is shorthand for a `Field` of that type.

    `identity` names a column that is filled with consecutive IDs on append. A `daily` table is
    partitioned by its date column `day`.
    """

    name: str
    fields: Mapping[str, Field | str]
    identity: str | None = None
    daily: bool = False

    def __post_init__(self):
        fields = {
            n: Field(f) if isinstance(f, str) else f for n, f in self.fields.items()
        }
        object.__setattr__(self, "fields", fields)

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> "TableSpec":
        """Build a spec from the schema of `df`."""
        return cls(name, dict(df.dtypes), **options)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {field.type}" for name, field in self.fields.items()
        )

    def with_fields(self, fields: Mapping[str, Field | str]) -> "TableSpec":
        """Return a copy of this spec with any missing `fields` appended."""
        missing = {
            name: field for name, field in fields.items() if name not in self.fields
        }
        return replace(self, fields={**self.fields, **missing})

    def with_widths(self, widths: Mapping[str, int]) -> "TableSpec":
        """Return a copy of this spec with length limits on the given columns."""
        updated = {
            name: replace(self.fields[name], width=width)
            for name, width in widths.items()
        }
        return replace(self, fields={**self.fields, **updated})

    def refused_column(self, df: DataFrame) -> Column:
        """Return the name of the first column violating `required` or `width`, or null if valid."""
        violations = []
        for name, field in self.fields.items():
            if name in df.columns and field.required:
                violations.append(when(col(quoted(name)).isNull(), name))
            if name in df.columns and field.width is not None:
                violations.append(when(length(quoted(name)) > field.width, name))
        return coalesce(*violations, lit(None).cast("string"))

    def check_columns(self, df: DataFrame) -> None:
        """Raise `ValueError` if `df` has a column that is not in the table schema."""
        unknown_cols = [name for name in df.columns if name not in self.fields]
        if unknown_cols:
            raise ValueError(
                f"table {self.name} has no column {', '.join(unknown_cols)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema, filling missing columns with their defaults."""
        self.check_columns(df)
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"cast({quoted(name) if name in input_cols else field.default or 'null'}"
                f" as {field.type}) as {quoted(name)}"
                for name, field in self.fields.items()
            )
        )
