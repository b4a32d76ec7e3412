"""Column helpers shared by the operators: money, rules, ids and ordered scans."""
