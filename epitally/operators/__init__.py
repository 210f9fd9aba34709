"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that reuse an aggregate compute it eagerly and materialise it in the shared checkpoint folder.
Temporary columns are prefixed with an underscore.
"""
