"""Organisation chart reports. The hierarchy may have multiple roots and arbitrary depth.

Employees whose chain of managers does not end at a root appear only in ``org_unreachable``.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators import hierarchy

PATH_SEPARATOR = " > "

_REPORT_COLUMN_NAMES = {
    "id": "employee_id",
    "parent_id": "manager_id",
    "level": "org_level",
    "path": "reporting_path",
    "ancestor_id": "superior_id",
    "children": "direct_reports",
    "descendants": "team_size",
    "height": "levels_below",
    "break_id": "break_employee_id",
}


def _nodes(employees: DataFrame) -> DataFrame:
    return employees.withColumnsRenamed(
        {"employee_id": "id", "manager_id": "parent_id"}
    )


def _build_level_report(nodes: DataFrame) -> DataFrame:
    report = nodes.select(
        "id", "first_name", "job_role", "parent_id", "level"
    ).withColumnsRenamed(_REPORT_COLUMN_NAMES)
    # Using the ID as the last sort key lets one manager's large team be split across partitions.
    return report.orderBy("org_level", "manager_id", "employee_id")


def _build_path_report(nodes: DataFrame) -> DataFrame:
    report = nodes.select(
        "id", "first_name", "parent_id", "level", "path"
    ).withColumnsRenamed(_REPORT_COLUMN_NAMES)
    return report.orderBy("org_level", "reporting_path", "employee_id")


def org_levels(employees: DataFrame) -> DataFrame:
    """Return employees with their depth in the hierarchy, sorted by level and manager."""
    return _build_level_report(hierarchy.compute_levels(_nodes(employees)))


def org_paths(employees: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Return employees with their path of first names from the root. The path is null if any name is missing."""
    return _build_path_report(
        hierarchy.build_paths(_nodes(employees), "first_name", separator)
    )


def org_levels_and_paths(
    employees: DataFrame, separator: str = PATH_SEPARATOR
) -> tuple[DataFrame, DataFrame]:
    """Build the level and path reports from a single traversal of the hierarchy."""
    nodes_with_paths = hierarchy.build_paths(_nodes(employees), "first_name", separator)
    return _build_level_report(nodes_with_paths), _build_path_report(nodes_with_paths)


def org_reporting_pairs(employees: DataFrame) -> DataFrame:
    """Pair each employee with every direct and indirect manager, including the number of levels between them."""
    return hierarchy.find_ancestors(_nodes(employees)).withColumnsRenamed(
        _REPORT_COLUMN_NAMES
    )


def org_team_sizes(employees: DataFrame) -> DataFrame:
    """Return each employee's direct report count, total team size and number of levels below."""
    return hierarchy.compute_subtree_sizes(_nodes(employees)).withColumnsRenamed(
        _REPORT_COLUMN_NAMES
    )


def org_unreachable(employees: DataFrame) -> DataFrame:
    """Return employees unreachable from a root due to an unknown manager or a cycle, with the record to correct."""
    detached_nodes = hierarchy.find_detached_nodes(
        _nodes(employees)
    ).withColumnsRenamed(_REPORT_COLUMN_NAMES)
    return detached_nodes.replace("missing_parent", "unknown_manager", subset="cause")
