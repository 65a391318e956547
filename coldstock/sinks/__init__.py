"""Writers: fact partitions, dimension tables and review exports."""
