"""Dataset specs: what each kind of submission holds and how it is checked.

Operators take column names as arguments and know nothing about property markets; the
values here are the presets for the quarterly property-market datasets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six main sectors, by their full names.
MAIN_SECTORS = ("RETAIL", "OFFICE", "HOTEL", "SERVICED_APARTMENT", "APARTMENT", "VLTH")

# Short sector codes used in file names and cells, and their full names.
SECTOR_ALIASES = {"APT": "APARTMENT", "SA": "SERVICED_APARTMENT"}

# File-name prefixes after which the sector is the second token.
SECTOR_PREFIXES = ("PM", "TENANT", "UPDATE")

# The 17 measure columns of a main-sector submission, in sheet order.
SECTOR_MEASURES = (
    "NLA", "GFA", "Leased_Area", "Vacant_Area", "Avg_Gross_Rent", "New_Supply",
    "Leased_Area_End_Of_Q", "Total_Supply", "Leased_Rooms", "Occupancy", "Leased_Units",
    "Avg_Rent", "Total_Launched_Units", "Total_Sold_Units", "Available_Units",
    "Quarterly_Sales", "Primary_Price",
)

# Text columns of a main-sector submission, in sheet order.
SECTOR_TEXT = (
    "Sector", "Date_Key", "Form", "Project_Name", "Sub_Project_Name", "Project_City_Name",
    "Project_District_Name", "Project_Status", "Project_Phase", "Sub_Project_Type", "Grade",
    "Developer", "Constructor", "Operator", "Construction_Status", "Launch_Year", "Latitude",
    "Longtitude", "Brand", "Branded_Flag",
)

SECTOR_COLUMNS = SECTOR_TEXT + SECTOR_MEASURES + ("Remark",)

# Control-total measures per sector, in audit order (m1..m4 in summaries).
AUDIT_MEASURES = {
    "RETAIL": ("NLA", "Leased_Area", "New_Supply"),
    "OFFICE": ("NLA", "Leased_Area_End_Of_Q", "New_Supply"),
    "HOTEL": ("Total_Supply", "Leased_Rooms", "New_Supply"),
    "SERVICED_APARTMENT": ("Total_Supply", "Leased_Units", "New_Supply"),
    "APARTMENT": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales"),
    "VLTH": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales"),
}

# Every measure audited by some sector, in the column order of the totals tables.
AUDIT_COLUMNS = (
    "NLA", "Leased_Area", "New_Supply", "Leased_Area_End_Of_Q", "Total_Supply", "Leased_Rooms",
    "Leased_Units", "Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales",
)

# Measures a fact patch may overwrite.
PATCHABLE_MEASURES = AUDIT_COLUMNS

# Supply and sold measure per sector, for market totals.
SUPPLY_MEASURE = {
    "RETAIL": "NLA", "OFFICE": "NLA", "HOTEL": "Total_Supply", "SERVICED_APARTMENT": "Total_Supply",
    "APARTMENT": "Total_Launched_Units", "VLTH": "Total_Launched_Units",
}
SOLD_MEASURE = {
    "RETAIL": "Leased_Area", "OFFICE": "Leased_Area_End_Of_Q", "HOTEL": "Leased_Rooms",
    "SERVICED_APARTMENT": "Leased_Units", "APARTMENT": "Total_Sold_Units", "VLTH": "Total_Sold_Units",
}

# Measures that are part of another one and cannot exceed it.
PARTS_OF_WHOLES = (
    ("Leased_Area", "NLA"), ("Leased_Area_End_Of_Q", "NLA"), ("Vacant_Area", "NLA"), ("NLA", "GFA"),
    ("Leased_Rooms", "Total_Supply"), ("Leased_Units", "Total_Supply"),
    ("Total_Sold_Units", "Total_Launched_Units"), ("Available_Units", "Total_Launched_Units"),
)

# Rent or price that describes a sector's market; hotels report none.
PRICE_MEASURE = {
    "RETAIL": "Avg_Gross_Rent", "OFFICE": "Avg_Gross_Rent", "SERVICED_APARTMENT": "Avg_Rent",
    "APARTMENT": "Primary_Price", "VLTH": "Primary_Price",
}

# Sectors whose natural key ends with the project type; the others end with the grade.
TYPE_KEYED_SECTORS = ("RETAIL", "VLTH")
# Sectors whose null grade defaults to "Unrated" and whose grade is mapped through the Grade dictionary.
GRADED_SECTORS = ("HOTEL", "OFFICE", "APARTMENT", "SERVICED_APARTMENT")
# Sectors whose type is mapped through the sector-scoped Type dictionary.
TYPED_SECTORS = ("RETAIL", "VLTH", "APARTMENT")

DEFAULT_DEVELOPER = "No Information"
DEFAULT_GRADE = "Unrated"

# Columns of a main-sector submission folded to ASCII before lookups.
SECTOR_FOLDED = (
    "Project_Name", "Sub_Project_Name", "Developer", "Constructor", "Operator",
    "Project_District_Name", "Project_City_Name", "Construction_Status",
)

# Declared length limits of raw cells: a default and per-column exceptions.
DEFAULT_LENGTH_LIMIT = 255
LENGTH_LIMITS = {"Remark": 2000}

# Sheet layout (header order) per sector: the shared text columns, the sector's measures, Remark.
_SHARED_HEADER = tuple(c for c in SECTOR_TEXT if c not in ("Brand", "Branded_Flag"))
SECTOR_LAYOUT_MEASURES = {
    "RETAIL": ("NLA", "GFA", "Leased_Area", "Vacant_Area", "Avg_Gross_Rent", "New_Supply"),
    "OFFICE": ("NLA", "Vacant_Area", "Avg_Gross_Rent", "New_Supply", "Leased_Area_End_Of_Q"),
    "HOTEL": ("New_Supply", "Total_Supply", "Leased_Rooms", "Occupancy"),
    "SERVICED_APARTMENT": ("New_Supply", "Total_Supply", "Leased_Units", "Avg_Rent"),
    "APARTMENT": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales", "Primary_Price"),
    "VLTH": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales", "Primary_Price"),
}


def sector_template(sector: str) -> tuple[str, ...]:
    """Expected header order of a sector's sheet."""
    extra = ("Brand", "Branded_Flag") if sector == "VLTH" else ()
    ordered = tuple(c for c in SECTOR_COLUMNS if c in _SHARED_HEADER + extra + SECTOR_LAYOUT_MEASURES[sector])
    return ordered + ("Remark",)


# Routing of file names to target tables by the first name token.
ROUTE_BY_PREFIX = {"PM": "product_mix", "TENANT": "tenants", "UPDATE": "fact_patches", "IP": "industrial_parks", "FDI": "fdi"}
ROUTE_BY_SECTOR = {s: s.lower() for s in MAIN_SECTORS}


@dataclass(frozen=True)
class Lookup:
    """A dictionary lookup of one column: ``domain`` entries, optionally scoped by ``scope``
    (a literal sector, or ``"row"`` for the row's own sector).  An ``if_kept`` lookup is done only if the dictionary has
    entries of its domain."""

    column: str
    domain: str
    scope: str | None = None
    strict: bool = True
    last_wins: bool = False
    fold_raw: bool = False
    if_kept: bool = False


@dataclass(frozen=True)
class DatasetSpec:
    """Declarative description of one submission dataset.  ``links`` are text columns that keep their case and accents."""

    name: str
    text_columns: tuple[str, ...]
    double_columns: tuple[str, ...] = ()
    folded: tuple[str, ...] = ()
    links: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    lookups: tuple[Lookup, ...] = ()
    duplicate_key: tuple[str, ...] = ()
    duplicate_scope: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    count_column: str | None = None
    city_column: str = "City"


PARK = DatasetSpec(
    name="industrial_parks",
    text_columns=("Form", "Project_Name", "Sub_Project_Name", "City", "District", "Zone", "Phase", "Project_Type",
                  "Project_Sub_Type", "Status", "Developer_Name", "Developer_Nationality", "Target_Industry"),
    double_columns=("PROJECT_Land_Area", "LAND_Leaseable_Land_Area", "LAND_Leased_Land_Area",
                    "LAND_Available_Land_Area", "RB_NLA", "LAND_AVG_Rent_Primary_Price", "Occupancy"),
    folded=("Project_Name", "Sub_Project_Name", "City", "District", "Developer_Name"),
    defaults={"Developer_Name": DEFAULT_DEVELOPER},
    lookups=(
        Lookup("City", "City"), Lookup("District", "District"), Lookup("Status", "Status"),
        Lookup("Project_Sub_Type", "Sub_Type", scope="IP"), Lookup("Developer_Name", "Developer", scope="IP"),
        Lookup("Project_Type", "Type", scope="IP", strict=False),
    ),
    duplicate_key=("Sub_Project_Name",),
    duplicate_scope=("Date_Key",),
    natural_key=("Sub_Project_Name", "District", "City", "Project_Sub_Type"),
    count_column="Sub_Project_Name",
)

TENANT = DatasetSpec(
    name="tenants",
    text_columns=("Project_Name", "Sub_Project_Name", "City", "District", "Project_Type", "Project_Sub_Type",
                  "Tenant_Name_VN", "Tenant_Name_ENG", "Nationality", "Slot", "Industry_Lv1", "Industry_Lv2"),
    double_columns=("Acquired_Area", "Tenant_Latitude", "Tenant_Longtitude"),
    folded=("Project_Name", "Sub_Project_Name", "City", "District", "Tenant_Name_VN", "Tenant_Name_ENG"),
    lookups=(
        Lookup("City", "City"), Lookup("District", "District"),
        Lookup("Project_Type", "Type", scope="IP", strict=False),
        Lookup("Nationality", "Country", strict=False),
    ),
    duplicate_key=("Tenant_Name_VN",),
    duplicate_scope=("Date_Key", "Sub_Project_Name"),
    count_column="Sub_Project_Name",
)

PRODUCT_MIX = DatasetSpec(
    name="product_mix",
    text_columns=("Sector", "Project_Name", "Sub_Project_Name", "Project_City_Name", "Project_District_Name",
                  "Grade", "Product_Code"),
    double_columns=("NSA", "LA", "GFA", "Primary_Price_NSA", "Primary_Price_LA", "Secondary_Price_NSA", "Discount", "Rent"),
    folded=("Project_Name", "Sub_Project_Name", "Project_City_Name", "Project_District_Name"),
    lookups=(
        Lookup("Project_City_Name", "City"), Lookup("Project_District_Name", "District"),
        Lookup("Grade", "Grade", strict=False),
    ),
    duplicate_key=("Product_Code",),
    duplicate_scope=("Date_Key", "Project_City_Name", "Project_District_Name", "Sub_Project_Name"),
    count_column="Sub_Project_Name",
    city_column="Project_City_Name",
)

FDI = DatasetSpec(
    name="fdi",
    text_columns=("Project_Name", "Business_Name", "Investor_Name", "Investor_Nationality", "Industry_Lv1",
                  "Investment_Form", "City", "District", "Description"),
    double_columns=("Registered_FDI", "Additional_FDI"),
    folded=("Project_Name", "Business_Name", "Investor_Name", "Investor_Nationality", "Industry_Lv1",
            "Investment_Form", "City", "District", "Description"),
    defaults={"District": DEFAULT_DEVELOPER},
    lookups=(
        Lookup("City", "City", last_wins=True, fold_raw=True),
        Lookup("District", "District", last_wins=True, fold_raw=True),
        Lookup("Investor_Nationality", "Nationality", last_wins=True, fold_raw=True),
        Lookup("Industry_Lv1", "Industry_Lv1", last_wins=True, fold_raw=True),
        Lookup("Investment_Form", "Investment_Form", strict=False, last_wins=True, fold_raw=True),
    ),
    count_column="Project_Name",
)


MACRO = DatasetSpec(
    name="macro",
    text_columns=("City", "District", "Indicator", "Attribute_lv1", "Attribute_lv2", "Indicator_Unit", "Source", "Input_Date"),
    double_columns=("value",),
    folded=("City", "District", "Indicator"),
    lookups=(Lookup("City", "City"), Lookup("Indicator", "Indicator", if_kept=True)),
    count_column="Indicator",
)

COMMENTARY = DatasetSpec(
    name="market_commentary",
    text_columns=("City", "Commentary_Image"),
    folded=("City",),
    links=("Commentary_Image",),
    lookups=(Lookup("City", "City"),),
    count_column="City",
)

INFRASTRUCTURE = DatasetSpec(
    name="infrastructure",
    text_columns=("Infratructure_Project", "City", "District", "Region", "Infrastructure_Level_1",
                  "Infrastructure_Level_2", "Source_Link"),
    folded=("Infratructure_Project", "City", "District"),
    links=("Source_Link",),
    lookups=(Lookup("City", "City"), Lookup("District", "District"),
             Lookup("Infrastructure_Level_1", "Infrastructure_Level_1", if_kept=True),
             Lookup("Infrastructure_Level_2", "Infrastructure_Level_2", if_kept=True)),
    count_column="Infratructure_Project",
)
