"""Required columns and spreadsheet headers for the three export types."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from tieout.functions.collections import nan_to_null

# Common placeholders for missing values, both manually entered and machine-generated.
NULL_MARKERS = frozenset(
    {"N/A", "n/a", "#N/A", "NA", "NULL", "null", "NaN", "nan"}
    | {
        "#N/A N/A",
        "#NA",
        "<NA>",
        "-NaN",
        "-nan",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    }
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Layout:
    """Schema of one export type. ``headers`` maps each standard column name, in order, to its spreadsheet header.

    Cells that exactly match one of ``missing_marks`` are read as null.
    """

    kind: str
    headers: Mapping[str, str]
    missing_marks: frozenset[str] = NULL_MARKERS

    @property
    def columns(self) -> list[str]:
        """The standard column names."""
        return list(self.headers)

    def with_headers(self, **headers: str) -> "Layout":
        """Return a copy with the given headers overridden, for source systems that name them differently."""
        if unknown_columns := headers.keys() - self.headers.keys():
            raise ValueError(
                f"the {self.kind} export has no column {', '.join(sorted(unknown_columns))}"
            )
        return replace(self, headers={**self.headers, **headers})

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename columns from their spreadsheet headers to their standard names."""
        renames = {
            header: name
            for name, header in self.headers.items()
            if name not in df.columns
        }
        return (
            df.toDF(*(renames.get(column, column) for column in df.columns))
            if renames
            else df
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the required columns as strings under their standard names, followed by ``extra_columns``.

        Input columns may use either the standard name or the header. Raises ``MissingColumnsError`` if any is missing.
        """
        df = self.rename(df)
        if missing_columns := [
            name for name in (*self.columns, *extra_columns) if name not in df.columns
        ]:
            raise MissingColumnsError(
                f"the {self.kind} export lacks the columns {', '.join(missing_columns)}"
            )
        return df.select(
            *(_cast_to_string(df.schema[name]) for name in self.columns), *extra_columns
        )


USAGE_LAYOUT = Layout(
    "usage",
    {
        "account_id": "CRM ID",
        "company_name": "Company",
        "contact_name": "Name",
        "contact_email": "Email",
        "license_key": "License Key",
        "status": "Status",
    },
)
ROLES_LAYOUT = Layout("roles", {"license_key": "license key", "user_role": "user role"})
CRM = Layout(
    "crm",
    {
        "account_id": "Account 18 digit Id",
        "company_name": "Account Name",
        "billing_country": "Billing Country",
        "brand_id": "Brand ID",
        "products": "Current Products",
        "contact_first_name": "First Name",
        "contact_last_name": "Last Name",
        "contact_email": "Email",
        "license_key": "License Information",
    },
)
LAYOUTS = (USAGE_LAYOUT, ROLES_LAYOUT, CRM)


def _cast_to_string(field: StructField) -> Column | str:
    if isinstance(field.dataType, StringType):
        return field.name
    if not isinstance(field.dataType, FractionalType):
        return F.col(field.name).cast("string")
    # Numeric keys with missing values often arrive as floats, and 1234.0 must match the string "1234".
    number = nan_to_null(F.col(field.name))
    integer_string = F.when(
        number % 1 == 0, number.try_cast("decimal(38, 0)").cast("string")
    )
    return F.coalesce(integer_string, number.cast("string")).alias(field.name)
