"""Column expressions shared by the jobs."""

from tidewater.functions.envelope import decoded_text, lenient_text, typed_image, with_envelope
from tidewater.functions.hashing import fold_of, split_hash
from tidewater.functions.numbers import decimal_number, integer_number, timestamp_value

__all__ = [
    "decimal_number", "integer_number", "timestamp_value", "decoded_text", "lenient_text",
    "typed_image", "with_envelope", "fold_of", "split_hash",
]
