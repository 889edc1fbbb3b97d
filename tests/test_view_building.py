"""Tests that column expressions are reused when views are rebuilt."""

from muster.plans.boards import captures
from muster.plans.roster.layer import InterfaceLayer
from tests.builders import at, make_board, rows, task


def test_new_layer_reads_new_tasks_without_rebuilding_expressions(given, monkeypatch):
    def get_current_task_gids(gid: str) -> list:
        inputs = given(board_sources=[make_board()], board_captures=[task(at(20), gid)])
        return rows(InterfaceLayer(inputs).board_current, "task_gid")

    assert get_current_task_gids("t1") == ["t1"]
    parsed_schemas = []
    original_declared = captures.declared
    monkeypatch.setattr(
        captures,
        "declared",
        lambda text, schema: parsed_schemas.append(schema)
        or original_declared(text, schema),
    )
    assert (
        get_current_task_gids("t2") == ["t2"]
        and captures.TASK_SCHEMA not in parsed_schemas
    )
