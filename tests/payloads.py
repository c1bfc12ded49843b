"""Reference implementation of app log payload parsing, using Python's json module."""

import json


def reference_flatten(payload):
    """Return the leaf fields of a payload, or None if the payload is invalid."""

    def get_field(parent, name, *allowed_types):
        value = (parent or {}).get(name)
        if value is not None and type(value) not in allowed_types:
            raise ValueError(name)
        return value

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        root = json.loads(payload, parse_constant=reject_constant)
        if not isinstance(root, dict):
            return None
        device = get_field(root, "device", dict)
        geo = get_field(root, "geo", dict)
        app = get_field(device, "app", dict)
        flags = get_field(root, "flags", list)
        coordinates = [get_field(geo, name, int, float) for name in ("lat", "lon")]
        return (
            *(
                get_field(device, "os", str),
                get_field(app, "version", str),
                get_field(app, "build", int),
            ),
            *(None if degrees is None else float(degrees) for degrees in coordinates),
            get_field(root, "latency_ms", int),
            flags and [get_field({"flag": flag}, "flag", str) for flag in flags],
        )
    except (TypeError, ValueError):
        return None
