"""Plain Python versions of the ingestion steps, to compare the jobs with."""

import json
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_input_rows, try_parse_json, get_nested_text


def expected_feed_entries(data_dir: str) -> list[dict]:
    rows = []
    for poll in read_input_rows(data_dir, "feed_polls"):
        for position, fields in enumerate(
            _parse_entries(_parse_feed_root(poll["body"])), start=1
        ):
            where = {"poll_id": poll["poll_id"], "position": position}
            rows.append(
                where
                | {"feed_url": poll["feed_url"], "polled_at": poll["polled_at"]}
                | fields
            )
    return rows


def expected_sent_entries(data_dir: str) -> list[dict]:
    entries, seen, sent = (
        expected_feed_entries(data_dir),
        {row["link"] for row in read_input_rows(data_dir, "seen_links")},
        [],
    )
    for time in sorted({entry["polled_at"] for entry in entries}):
        sent += [
            entry
            for entry in entries
            if entry["polled_at"] == time and entry["link"] not in seen
        ]
        seen |= {entry["link"] for entry in sent}
    return sent


def is_good_poll(poll: dict) -> bool:
    return poll["http_status"] == 200 and _parse_feed_root(poll["body"]) is not None


def loaded_messages(data_dir: str) -> list[dict]:
    files = {
        file["file_path"]: file for file in read_input_rows(data_dir, "landing_files")
    }
    return [
        {
            "file_path": path,
            "id": get_nested_text(message, "msg_id"),
            "rss_entry": canonical_json(
                message.get("rss_entry") if isinstance(message, dict) else None
            ),
            "link": get_nested_text(message, "rss_entry", "link"),
            "title": get_nested_text(message, "rss_entry", "title"),
            "load_timestamp": file["landed_at"],
        }
        for path, file in files.items()
        for message in try_parse_json(file["file_text"], list) or []
    ]


def canonical_json(value: object) -> str | None:
    return (
        None
        if value is None
        else json.dumps(
            value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
    )


def with_canonical_entries(rows: list[dict]) -> list[dict]:
    return [
        row
        | {
            "rss_entry": row["rss_entry"]
            and canonical_json(json.loads(row["rss_entry"]))
        }
        for row in rows
    ]


def _parse_feed_root(body: str | None) -> minidom.Element | None:
    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    return root if root.tagName in ("rss", "feed") else None


def _parse_entries(root: minidom.Element | None) -> list[dict]:
    if root is None:
        return []
    is_atom = root.tagName == "feed"
    return [
        {
            "title": _get_child_text(item, "title"),
            "summary": _get_child_text(item, "summary" if is_atom else "description"),
            "link": _get_atom_link(item) if is_atom else _get_child_text(item, "link"),
            "published": _get_child_text(item, "published" if is_atom else "pubDate"),
            "source": (
                _get_child_text(channel, "title")
                if _get_children(channel, "title")
                else "Unknown"
            ),
        }
        for channel in ([root] if is_atom else _get_children(root, "channel"))
        for item in _get_children(channel, "entry" if is_atom else "item")
    ]


def _get_children(element: minidom.Element, name: str) -> list[minidom.Element]:
    return [child for child in element.childNodes if child.nodeName == name]


def _get_child_text(element: minidom.Element, name: str) -> str | None:
    found = _get_children(element, name)
    return (
        "".join(node.data for node in found[0].childNodes).strip(" \t\r\n")
        if found
        else None
    )


def _get_atom_link(entry: minidom.Element) -> str | None:
    links = [
        link
        for link in _get_children(entry, "link")
        if link.getAttribute("rel") in ("", "alternate")
    ]
    return links[0].getAttribute("href").strip(" ") if links else None
