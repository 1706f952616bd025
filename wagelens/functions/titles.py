"""Standardize free-text job titles and map them to job fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import match_first_rule


@dataclass(frozen=True)
class RoleFamily:
    """A group of roles that forms one job field and is subdivided by seniority level."""

    field: str
    pattern: str
    role: str
    specialities: tuple[tuple[str, str], ...]


def _build_and_pattern(first: str, second: str) -> str:
    return rf"(?s)\A(?=.*?(?:{first}))(?=.*?(?:{second}))"


# Title taxonomy: unanchored patterns matched against the lowercased title. The first match in
# each list wins, and a speciality applies only to titles without a seniority level.
SENIORITY_LEVELS = (
    (r"senior|lead|(?<!\S)sr(?!\S)", "Senior"),
    (r"junior|(?<!\S)jr(?!\S)", "Junior"),
    (r"principal|staff", "Principal"),
)
ROLE_FAMILIES = (
    RoleFamily(
        field="Software Engineering",
        pattern=r"software\s+engineer|developer|programmer|swe\b|front\s*end|back\s*end|full\s*stack",
        role="Software Engineer",
        specialities=(
            (_build_and_pattern("front", "end|developer"), "Frontend Engineer"),
            (_build_and_pattern("back", "end|developer"), "Backend Engineer"),
            (_build_and_pattern("full", "stack|developer"), "Full Stack Engineer"),
        ),
    ),
    RoleFamily(
        field="Data Science",
        pattern=r"data\s+scien|analyst",
        role="Data Scientist",
        specialities=(("analyst", "Data Analyst"),),
    ),
    RoleFamily(
        field="Machine Learning",
        pattern=r"(machine|deep)\s+learning|(ml|ai)\s+engineer",
        role="ML Engineer",
        specialities=(("research", "ML Research Scientist"),),
    ),
)
ROLES_WITHOUT_SENIORITY = (
    (r"devops|sre|site\s+reliability|infra|cloud", "DevOps/Cloud Engineer"),
    (r"(product|project|program)\s+manager", "Product/Project Manager"),
    (r"tech|engineer|architect|administrator|it\b", "Other Tech Role"),
)

FIELD_TITLES = {
    family.field: (
        family.role,
        *(f"{level} {family.role}" for _, level in SENIORITY_LEVELS),
        *(label for _, label in family.specialities),
    )
    for family in ROLE_FAMILIES
}
FIELDS = tuple(FIELD_TITLES)


def field_slug(field: str) -> str:
    """Convert a job field name to snake_case for use in column and directory names."""
    return field.lower().replace(" ", "_")


def standard_title(title: Column) -> Column:
    """Map a title to one of 22 labels, using 'Unknown' for null and 'Other' for unrecognised titles."""
    text = F.lower(title)
    seniority = match_first_rule(text, SENIORITY_LEVELS)

    def build_label(family: RoleFamily) -> Column:
        role_with_seniority = F.concat(seniority, F.lit(f" {family.role}"))
        return F.coalesce(
            role_with_seniority,
            match_first_rule(text, family.specialities),
            F.lit(family.role),
        )

    rules = [
        *((family.pattern, build_label(family)) for family in ROLE_FAMILIES),
        *ROLES_WITHOUT_SENIORITY,
    ]
    return (
        match_first_rule(text, rules).when(text.isNull(), "Unknown").otherwise("Other")
    )


def job_field(standardized_title: Column) -> Column:
    """Return the job field of a standardized title, or null if it has none."""
    pairs = ",".join(
        f"{title}:{field}" for field in FIELDS for title in FIELD_TITLES[field]
    )
    return F.try_element_at(F.str_to_map(F.lit(pairs)), standardized_title)
