"""Shared CLI argument definitions. Each argument has the same meaning in every command."""

from datetime import date

from edgetally.plans import defaults
from edgetally.plans.catalog import all_plans

_SWITCH = {"action": "store_true"}
_REQUIRED = {"required": True}

OPTIONS = {
    "paths": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "log files or folders, gzip or plain",
    },
    "inbox": {"help": "folder in which log files arrive"},
    "notifications": {
        "help": "folder of JSON lines with delivery_id, received_at and payload"
    },
    "bucket": {"help": "root of the log bucket"},
    "exports": {"help": "root under which the per-object exports were written"},
    "location": {"help": "folder of log rows"},
    "statement": {"help": "SQL text"},
    "name": {
        "choices": sorted(all_plans()),
        "metavar": "NAME",
        "help": "see the command 'plans'",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "--output": _REQUIRED
    | {"help": "folder for the results; must not hold earlier ones"},
    "--state": _REQUIRED
    | {"help": "folder in which the job keeps its progress and tables"},
    "--logs": _REQUIRED
    | {"help": "root of the bucket that holds the announced objects"},
    "--destination": _REQUIRED
    | {"help": "root under which the output keys are written"},
    "--names": _REQUIRED | {"help": "CSV file of name lengths, gzip or plain"},
    "--strict": _SWITCH | {"help": "fail on faulty input instead of setting it aside"},
    "--salvage": _SWITCH
    | {"help": "number the lines, and quarantine damaged gzip files too"},
    "--unknown": _SWITCH | {"help": "report unrecognised user agents instead"},
    "--gzip": _SWITCH | {"help": "compress the output"},
    "--allow-backfill": _SWITCH | {"help": "also process restored objects"},
    "--by-bucket": _SWITCH
    | {"help": "--logs is a store, such as s3a://, of the buckets named"},
    "--prefix": {"default": "", "help": "only the keys that start with this"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; default: catch up",
    },
    "--format": {
        "default": "json",
        "choices": ("json", "parquet"),
        "help": "format of the rows",
    },
    "--table": {
        "default": "access_logs",
        "help": "name of the table (default: %(default)s)",
    },
    "--download-host": {
        "default": defaults.DOWNLOAD_HOST,
        "help": "host that serves packages",
    },
    "--rate": {"type": int, "help": "keep one in this many (default: %(default)s)"},
    "--seed": {"type": int, "default": 0},
    "--start": {"type": date.fromisoformat, "default": defaults.ARCHIVE_START},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "last date; default: today in UTC",
    },
    "--samples": {"type": int, "default": 100, "help": "about this many dates"},
}
