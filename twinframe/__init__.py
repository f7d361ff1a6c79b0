"""Load paginated JSON responses from a twin graph service into typed Spark tables."""

from twinframe.operators.conform import conform
from twinframe.operators.documents import parse_documents
from twinframe.operators.inference import SchemaError, infer_schema, type_census
from twinframe.operators.loads import Load, load_pages
from twinframe.operators.schemas import load_schema, save_schema
from twinframe.session import build_session
from twinframe.sources.options import OptionsError
from twinframe.sources.paged import register_source
from twinframe.sources.reader import Reader, load_query, read
from twinframe.sources.scans import read_pages

__all__ = [
    "Load",
    "OptionsError",
    "Reader",
    "SchemaError",
    "build_session",
    "conform",
    "infer_schema",
    "load_pages",
    "load_query",
    "load_schema",
    "parse_documents",
    "read",
    "read_pages",
    "register_source",
    "save_schema",
    "type_census",
]
