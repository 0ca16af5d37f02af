"""Operations on training corpora: filtering, deduplication, mixing, packing, search and scoring."""
