"""Links between the columns of a workbook's tabs."""

from sheetflow.operators.relations import WORKBOOK_RELATIONS_SQL, column_values, workbook_relations
from sheetflow.plans import read_table
from sheetflow.session import tasks_for
from conftest import duck_rows, same_bag


def test_small_workbook(spark):
    grid = {"people": [["id", "name"], ["1", "Bo"], ["2", " "], ["3", "7"], ["03", "Bo "]],
            "teams": [["person", "label"], ["1", "Bo"], ["1", "x"], ["9", ""], ["", "x"]],
            "twice": [["id", "id"], ["1", "1"]]}
    rows = [("w", tab, i, cells) for tab, lines in grid.items() for i, cells in enumerate(lines)]
    rows += [("v", "people", 0, ["id"]), ("v", "people", 1, ["1"])]
    cells = spark.createDataFrame(rows, "workbook string, tab string, row_no long, cells array<string>")
    assert sorted(map(tuple, workbook_relations(cells).collect())) == [
        ("w", "people", "id", "teams", "person", 3, 1, 1), ("w", "people", "name", "teams", "label", 3, 1, 0),
        ("w", "teams", "label", "people", "name", 2, 1, 0), ("w", "teams", "person", "people", "id", 2, 1, 0)]
    assert workbook_relations(cells.limit(0)).count() == 0


def test_equals_reference_sql(spark, sf0001):
    found = workbook_relations(read_table(spark, sf0001, "tab_cells")).collect()
    assert found and same_bag(map(tuple, found), duck_rows(WORKBOOK_RELATIONS_SQL, sf0001))


def test_memory_of_a_task_does_not_grow_with_the_tabs(spark, sf0001):
    assert tasks_for(spark.range(6), rows_each=1) == 6
    plan = column_values(read_table(spark, sf0001, "tab_cells"))._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan and "ShuffledHashJoin [workbook" in plan and "SortMergeJoin [workbook" not in plan
