"""Small made-up source rows for hand-worked cases."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def user(uid, created=None, name=None, updated=None, **kw):
    created = created or ts(2024, 1, 1)
    return {"id": uid, "display_name": name if name is not None else f"name-{uid}", "created_at": created,
            "updated_at": updated or created, "email": f"{uid}@example.com", **kw}


def content(cid, created=None, **kw):
    created = created or ts(2024, 1, 1)
    return {"id": cid, "url": f"https://example.com/{cid}", "status": "done", "created_at": created,
            "updated_at": created, **kw}


def place(pid, country="TW", name=None, **kw):
    return {"id": pid, "google_maps_id": f"g-{pid}", "country_code": country,
            "english_display_name": name or f"place-{pid}", "created_at": ts(2023, 1, 1),
            "updated_at": ts(2023, 1, 1), **kw}


def prop(pid, **kw):
    return {"id": pid, "slug": f"slug-{pid}", "zhtw_display_name": f"z{pid}", "category_type": "label",
            "is_active": True, "created_at": ts(2023, 1, 1), "updated_at": ts(2023, 1, 1), **kw}


def save(uid, cid, created=None, **kw):
    created = created or ts(2024, 2, 1)
    return {"user_id": uid, "content_id": cid, "status": "done", "is_deleted": False, "created_at": created,
            "updated_at": created, **kw}


def link(cid, pid):
    return {"content_id": cid, "place_id": pid}


def carries(pid, prop_id, **kw):
    return {"place_id": pid, "property_id": prop_id, "priority": 0, "pinned": False, "is_active": True,
            "created_at": ts(2023, 1, 1), "updated_at": ts(2023, 1, 1), **kw}


def tables(users=(), contents=(), places=(), props=(), saves=(), links=(), carried=()):
    return {"users": list(users), "contents": list(contents), "places": list(places),
            "property_mapping": list(props), "user_contents": list(saves), "content_places": list(links),
            "place_properties": list(carried)}
