"""Training-data preparation: filtering, de-duplication, mixing, packing and search at corpus scale.

Nothing else in the library depends on this subpackage.
"""
