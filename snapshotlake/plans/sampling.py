"""Parse the command-line arguments for a sample run."""

import logging
import re
from collections.abc import Sequence

log = logging.getLogger(__name__)


def parse_sample_size(arguments: Sequence[str]) -> int | None:
    """Return the positive integer N from ``sample -n N``, or ``None`` (a full run) otherwise."""
    match list(arguments):
        case ["sample", "-n", size] if re.fullmatch("0*[1-9][0-9]*", size):
            return int(size)
        case [_, *_]:
            log.warning(
                "ignoring %s, which is not 'sample -n N'; running in full",
                list(arguments),
            )
    return None
