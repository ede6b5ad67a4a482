SELECT model_path, kind, id, features FROM V WHERE kind IS NOT NULL
