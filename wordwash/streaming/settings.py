"""Configuration for the text-cleaning stream."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

STARTING_POSITIONS = ("latest", "earliest")

# Maps each setting to its environment variable.
ENV_VARS = {
    "app_name": "APP_NAME",
    "source_address": "KAFKA_BOOTSTRAP_SERVERS",
    "input_topic": "KAFKA_STREAM_TEXT_TOPIC",
    "output_topic": "KAFKA_CLEANED_TEXT_TOPIC",
    "checkpoint": "CHECKPOINT_LOCATION",
    "output_address": "KAFKA_OUTPUT_SERVERS",
    "starting_position": "STARTING_POSITION",
    "batch_limit": "BATCH_LIMIT",
    "table_address": "CASSANDRA_HOST",
    "keyspace": "CASSANDRA_KEYSPACE",
    "table_name": "CASSANDRA_TABLE",
    "store_address": "REDIS_HOST",
    "store_port": "REDIS_PORT",
    "store_table": "REDIS_TABLE",
}


@dataclass(frozen=True)
class Settings:
    """Source and sink settings for the stream. The first five fields are required.

    Each address is either a server or a folder used in its place. ``checkpoint`` must stay the
    same across restarts. ``output_address`` defaults to ``source_address``.
    """

    app_name: str = ""
    source_address: str = ""
    input_topic: str = ""
    output_topic: str = ""
    checkpoint: str = ""
    output_address: str = ""
    starting_position: str = "latest"
    batch_limit: int | None = None
    table_address: str = ""
    keyspace: str = ""
    table_name: str = ""
    store_address: str = ""
    store_port: int = 6379
    store_table: str = ""

    def __post_init__(self) -> None:
        self.require(
            "app_name", "source_address", "input_topic", "output_topic", "checkpoint"
        )
        if self.starting_position not in STARTING_POSITIONS:
            raise ValueError(f"starting_position must be one of {STARTING_POSITIONS}")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from the environment variables in :data:`ENV_VARS`."""
        raw_values = {
            name: environment.get(variable) for name, variable in ENV_VARS.items()
        }
        int_fields = ("batch_limit", "store_port")
        return cls(
            **{k: int(v) if k in int_fields else v for k, v in raw_values.items() if v}
        )

    def require(self, *names: str) -> None:
        """Raise ``ValueError`` if any of the named settings is missing or blank."""
        missing = [name for name in names if not (getattr(self, name) or "").strip()]
        if missing:
            details = ", ".join(f"{name} ({ENV_VARS[name]})" for name in missing)
            raise ValueError(f"missing settings: {details}")
