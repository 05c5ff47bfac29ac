WITH RECURSIVE $clusters
FROM clusters
