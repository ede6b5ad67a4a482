SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM S
