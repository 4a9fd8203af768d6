"""Training-data operators: text documents in, clean tokenised corpora out.

Each module holds one operator over DataFrames of documents (``doc_id``,
``text`` and any further columns); ``queries`` applies them to the tables of
a folder. Nothing else in the library depends on this subpackage.
"""

import sys

from cardwatch.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
