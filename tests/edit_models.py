"""Pure Python reference implementations of the editing jobs that process one request at a time."""

from __future__ import annotations

import re
from collections import defaultdict

FLOOR, CEILING = 5_000_000_000, 8_000_000_000


def typed(request: dict) -> dict:
    """Trim a request's strings, cast its integers and default its taxon ID. `sound` marks it as valid for an add."""
    fields = {
        name: (value.strip(" ") or None) if isinstance(value, str) else value
        for name, value in request.items()
    }
    numeric_columns = [
        name
        for name in ("taxon_sort_target", "is_ultrataxon", "sp_id", "rli_2020")
        if fields[name]
    ]
    parseable_columns = [
        name for name in numeric_columns if re.fullmatch("-?[0-9]{1,18}", fields[name])
    ]
    fields |= dict.fromkeys(numeric_columns) | {
        name: int(fields[name]) for name in parseable_columns
    }
    if (
        request["edit_kind"] == "add"
        and fields["is_ultrataxon"] == 1
        and fields["sp_id"] is not None
    ):
        fields["taxon_id"] = fields["taxon_id"] or f"u{fields['sp_id']}"
    is_valid = (
        numeric_columns == parseable_columns
        and fields["taxon_sort_target"] is not None
        and (
            fields["is_ultrataxon"] == 1
            or fields["is_ultrataxon"] == 0
            and fields["taxon_id"] is not None
        )
        and (fields["sp_id"] is None or 0 < fields["sp_id"] < 10**10)
        and -(2**31) <= (fields["rli_2020"] or 0) < 2**31
    )
    return fields | {"edit_kind": request["edit_kind"], "sound": is_valid}


def get_max_sp_id(rows: list[dict]) -> int:
    return max(
        (row["sp_id"] for row in rows if FLOOR < (row["sp_id"] or 0) < CEILING),
        default=FLOOR,
    )


def shift_sort_positions(
    rows: list[dict], after_position: int, offset: int
) -> list[dict]:
    shift_mask = (
        row["taxon_sort"] is not None and row["taxon_sort"] > after_position
        for row in rows
    )
    return [
        {**row, "taxon_sort": row["taxon_sort"] + offset} if should_shift else row
        for row, should_shift in zip(rows, shift_mask)
    ]


def build_checklist_row(request: dict, highest: int) -> dict:
    sp_id = request["sp_id"] or highest + 1
    position = request["taxon_sort_target"] + 1
    return request | {
        "sp_id": sp_id,
        "taxon_id": request["taxon_id"] or f"u{sp_id}",
        "taxon_sort": position,
    }


def commit_additions(checklist: list[dict], requests: list[dict]) -> list[tuple]:
    """Return the expected output rows of `add_taxa_commit`."""
    add_requests = sorted(
        (typed(row) for row in requests if row["edit_kind"] == "add"),
        key=lambda row: row["request_id"],
    )
    positions = {row["taxon_sort"] for row in checklist}
    used_ids = {row["taxon_id"] for row in checklist}
    rejected_batches, new_positions = set(), set()
    for request in add_requests:
        batch_id = request["batch_id"]
        target = request["taxon_sort_target"]
        target_exists = target in positions or (batch_id, target) in new_positions
        if not request["sound"] or not target_exists or request["taxon_id"] in used_ids:
            rejected_batches.add(batch_id)
        used_ids |= {request["taxon_id"]} - {None}
        new_positions.add((batch_id, (target or 0) + 1))

    columns = "taxon_id", "taxon_sort", "sp_id", "taxon_name", "request_id"
    while True:
        rows = [{name: row.get(name) for name in columns} for row in checklist]
        for request in (
            request
            for request in add_requests
            if request["batch_id"] not in rejected_batches
        ):
            new_row = build_checklist_row(request, get_max_sp_id(rows))
            if any(row["taxon_id"] == new_row["taxon_id"] for row in rows):
                rejected_batches.add(request["batch_id"])
                break
            rows = [
                *shift_sort_positions(rows, request["taxon_sort_target"], 1),
                new_row,
            ]
        else:
            return [tuple(row[name] for name in columns) for row in rows]


def apply_mixed_edits(
    checklist: list[dict], requests: list[dict]
) -> tuple[list[dict], set[int], list[tuple]]:
    """Apply interleaved adds and deletes. Return the updated checklist, applied request IDs and audit rows."""
    columns = (
        "taxon_id",
        "taxon_sort",
        "sp_id",
        "taxon_name",
        "taxon_level",
        "is_ultrataxon",
    )
    rows = [{name: row[name] for name in columns} for row in checklist]
    batches = defaultdict(list)
    for request in sorted(requests, key=lambda row: row["request_id"]):
        batches[request["batch_id"]].append(typed(request))

    max_sp_id = get_max_sp_id(rows)
    applied_ids = set()
    audit_rows = []
    for batch in batches.values():
        for transaction in (
            [batch]
            if any(edit["edit_kind"] == "add" for edit in batch)
            else [[edit] for edit in batch]
        ):
            staged_rows = rows
            staged_max_sp_id = max_sp_id
            staged_audit_rows = []
            for request in transaction:
                if (
                    updated_rows := _after(staged_rows, request, staged_max_sp_id)
                ) is None:
                    break
                staged_audit_rows += _diff_rows(
                    request["request_id"], staged_rows, updated_rows
                )
                staged_rows = updated_rows
                staged_max_sp_id = max(
                    staged_max_sp_id, get_max_sp_id(updated_rows[-1:])
                )
            else:
                rows, max_sp_id = staged_rows, staged_max_sp_id
                applied_ids |= {request["request_id"] for request in transaction}
                audit_rows += staged_audit_rows
    return rows, applied_ids, audit_rows


def _after(rows: list[dict], request: dict, highest: int) -> list[dict] | None:
    positions = {row["taxon_id"]: row["taxon_sort"] for row in rows}
    if (
        request["edit_kind"] == "delete"
        and (position := positions.get(request["taxon_id"])) is not None
    ):
        return shift_sort_positions(
            [row for row in rows if row["taxon_id"] != request["taxon_id"]],
            position,
            -1,
        )
    if (
        request["edit_kind"] == "add"
        and request["sound"]
        and request["taxon_sort_target"] in positions.values()
    ):
        if (new_row := build_checklist_row(request, highest))[
            "taxon_id"
        ] not in positions:
            return [
                *shift_sort_positions(rows, request["taxon_sort_target"], 1),
                new_row,
            ]
    return None


def _diff_rows(request_id: int, before: list[dict], after: list[dict]) -> list[tuple]:
    def build_snapshot(rows: list[dict]) -> tuple[dict, set]:
        parent_sp_ids = {
            row["sp_id"] for row in rows if row["taxon_level"] == "ssp"
        } - {None}
        flagged_ids = {
            row["taxon_id"]
            for row in rows
            if row["is_ultrataxon"] is None and row["sp_id"] not in parent_sp_ids
        }
        return {row["taxon_id"]: row for row in rows}, flagged_ids

    (old, old_flags), (new, new_flags), differences = (
        build_snapshot(before),
        build_snapshot(after),
        [],
    )
    for key in (old.keys() ^ new.keys()) | (old_flags ^ new_flags):
        operation = (
            "insert" if key not in old else "delete" if key not in new else "update"
        )
        values = (
            snapshot.get(key, {}).get(name)
            for name in ("taxon_sort", "taxon_name")
            for snapshot in (old, new)
        )
        flags = (
            1 if key in flagged_ids else None for flagged_ids in (old_flags, new_flags)
        )
        differences.append(
            (
                request_id,
                key,
                operation,
                (old.get(key) or new[key])["sp_id"],
                *values,
                *flags,
            )
        )
    return differences
