"""The warehouse data model: staging, the sales fact table, its dimensions and the commune history."""
