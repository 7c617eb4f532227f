"""Entity resolution for tables and knowledge graphs on Apache Spark."""

from samewise.operators.cascade import Thresholds
from samewise.operators.evaluation import evaluate
from samewise.operators.profiles import ProfileForm
from samewise.operators.similarity import MinHash, similarity_join, similarity_self_join
from samewise.operators.triples import TripleFilter
from samewise.plans.file_linkage import FileLinkage
from samewise.plans.graph_linkage import GraphLinkage
from samewise.plans.record_linkage import RecordLinkage, english_stop_words

__all__ = [
    "FileLinkage",
    "GraphLinkage",
    "MinHash",
    "ProfileForm",
    "RecordLinkage",
    "Thresholds",
    "TripleFilter",
    "english_stop_words",
    "evaluate",
    "similarity_join",
    "similarity_self_join",
]
