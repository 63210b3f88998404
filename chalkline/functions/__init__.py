"""Column expressions shared by every model: JSON access, descriptor codes,
surrogate keys, naming and school-year arithmetic."""

from chalkline.functions.descriptors import code_of, descriptor_namespace, split_descriptor
from chalkline.functions.documents import jget, json_object, parse_document
from chalkline.functions.keys import surrogate_key
from chalkline.functions.naming import snake_case
from chalkline.functions.dates import school_year, school_year_bounds
from chalkline.functions.paths import landing_path_fields

__all__ = [
    "code_of", "descriptor_namespace", "split_descriptor", "jget", "json_object",
    "parse_document", "surrogate_key", "snake_case", "school_year", "school_year_bounds",
    "landing_path_fields",
]
