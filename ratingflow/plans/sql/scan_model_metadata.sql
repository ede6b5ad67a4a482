SELECT model_path, class, version, rank FROM META
