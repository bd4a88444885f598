"""Jobs over a data folder: each reads its input tables from the folder,
runs the operators and returns the result as a DataFrame.  Jobs that write
(topic folders, history and state tables) do so under the cluster's shared
checkpoint folder, one fresh sub-folder per run."""
