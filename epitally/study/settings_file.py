"""Load settings from a config file whose keys are the fields of ``Study``, or of ``Programme`` if it lists studies."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, fields, is_dataclass
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from epitally.study.settings import Programme, Study

try:
    import yaml
except ImportError:
    yaml = None


def load_study(path: str | Path) -> Study | Programme:
    """Load a study or programme from a local YAML, TOML or JSON file."""
    path = Path(path)
    parsers = {".json": json.loads, ".toml": tomllib.loads}
    if yaml is not None:
        parsers |= {".yml": yaml.safe_load, ".yaml": yaml.safe_load}
    if path.suffix not in parsers:
        raise ValueError(
            f"cannot read {path}: settings must end in one of {', '.join(parsers)} (YAML needs PyYAML)"
        )
    return study_from_mapping(parsers[path.suffix](path.read_text(encoding="utf-8")))


def study_from_mapping(settings: Mapping[str, Any]) -> Study | Programme:
    """Build a study or programme from nested dictionaries and lists.

    Unknown keys and invalid types raise a ``ValueError`` that names the setting.
    """
    return (
        _parse_value(Programme, settings, "programme")
        if "studies" in settings
        else _parse_value(Study, settings, "study")
    )


def _parse_value(expected_type: Any, value: Any, key_path: str) -> Any:
    origin = get_origin(expected_type)
    type_args = get_args(expected_type)
    if origin is UnionType:
        return _parse_union(type_args, value, key_path)
    if is_dataclass(expected_type):
        return _parse_section(
            expected_type,
            {"path": value} if isinstance(value, str) else value,
            key_path,
        )
    if origin is Mapping and isinstance(value, Mapping):
        return {
            str(key): _parse_value(type_args[1], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
    if origin is Sequence and isinstance(value, list | tuple):
        return tuple(_parse_value(type_args[0], item, key_path) for item in value)
    if expected_type is date and isinstance(value, str):
        return date.fromisoformat(value)
    if type(value) is expected_type or (
        expected_type in (float, str) and type(value) is int
    ):
        return value if type(value) is expected_type else expected_type(value)
    raise ValueError(
        f"{key_path}: {value!r} is not of the kind {(origin or expected_type).__name__}"
    )


def _parse_union(member_types: Sequence[Any], value: Any, key_path: str) -> Any:
    if value is None and NoneType in member_types:
        return None
    if type(value) in member_types:
        return value
    return _parse_value(
        [member for member in member_types if member is not NoneType][-1],
        value,
        key_path,
    )


def _parse_section(cls: type, value: Any, key_path: str) -> Any:
    if not isinstance(value, Mapping):
        raise ValueError(f"{key_path}: expected a section of settings, not {value!r}")
    field_types = get_type_hints(cls)
    if unknown_keys := [key for key in value if key not in field_types]:
        raise ValueError(
            f"{key_path}: unknown setting(s) {unknown_keys}; known are {list(field_types)}"
        )
    required = [
        field.name
        for field in fields(cls)
        if field.default is MISSING and field.default_factory is MISSING
    ]
    if missing_keys := [name for name in required if name not in value]:
        raise ValueError(f"{key_path}: missing setting(s) {missing_keys}")
    return cls(
        **{
            key: _parse_value(field_types[key], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
    )
