"""Operations of a training-data pipeline: documents in, filtered, mixed and encoded documents out."""
